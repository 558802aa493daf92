import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Folder of tokenizer files, named by TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: copies, near copies, shared passages, odd white space, empty and null."""
    r = random.Random(5)
    words = ["on", "the", "étude", "river", "grün", "token", "salt", "a", "of", "where", "stone", "北京", "mill"]

    def prose(n):
        return " ".join(r.choice(words) + r.choice(["", "", ",", ".", "\n"]) for _ in range(n))

    long = prose(400)
    passage = prose(60)
    out = [None, "", " ", "a", "...", long, long, long[:900] + " changed " + long[900:], prose(50) + passage + prose(50),
           passage, prose(30) + passage[3:], "ab" * 300, "ab" * 170 + "c" + "ab" * 100, "x  y\t\n z   ", None,
           "A  the THE the \x1c end ", "▁ <s> </s> <0x0A> 😀😀"]
    out += [prose(r.randint(1, 300)) for _ in range(25)]
    out += [long[i:] for i in range(1, 8)]
    return out
