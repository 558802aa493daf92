"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases, each the shortest string not seen before in it, as a
dictionary compressor does. Texts that compress alike share phrases, so the share of equal
minimum hashes of their phrase sets tells how alike they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import prepare_texts

HASHES = 64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def parse_phrases(data: bytes) -> list[int]:
    """Where the phrases of a text's UTF-8 bytes end. A last string seen before adds nothing."""
    children: dict[int, int] = {}  # a phrase's number times 256, and a next byte: the longer phrase
    find, ends, phrase = children.get, [], 0
    for end, byte in enumerate(data, 1):
        step = phrase | byte
        phrase = find(step)
        if phrase is None:
            ends.append(end)
            children[step] = len(ends) << 8
            phrase = 0
    return ends


def hash_phrases(data: bytes, ends: list[int]) -> np.ndarray:
    """A 31-bit hash of each phrase: a polynomial in its bytes, taken from sums over the text."""
    if not ends:
        return np.zeros(0, np.int32)
    bounds = np.array([0, *ends])
    powers = np.cumprod(np.full(len(data), BASE, np.uint64))
    sums = np.r_[np.uint64(0), np.cumsum(powers * (np.frombuffer(data, np.uint8) + np.uint64(1)))]
    # Counted from its own end, a phrase has the same value wherever it stands.
    shift = np.cumprod(np.full(len(data), INVERSE, np.uint64))[bounds[1:] - 1]
    mixed = (sums[bounds[1:]] - sums[bounds[:-1]]) * shift
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)).astype(np.int32)


def minimum_hashes(data: bytes, hashes: int = HASHES) -> np.ndarray:
    """The `hashes` smallest hashes of the phrases of a text, in order."""
    found = np.sort(hash_phrases(data, parse_phrases(data)))
    return found[np.diff(found, prepend=-1) > 0][:hashes]


def phrase_fingerprints(docs: DataFrame, column: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add `name`, the minimum hashes of the phrases of the whole text in `column`.

    Equal texts get equal fingerprints. A null or empty text has an empty one. An existing
    column of that name is replaced. Rows don't depend on each other.
    """
    prepare_texts(docs.sparkSession)

    @F.pandas_udf("array<int>")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([minimum_hashes((t or "").encode()) for t in texts])

    return docs.withColumn(name, fingerprint(F.col(column)))


def likeness(a: Column, b: Column, hashes: int = HASHES) -> Column:
    """Estimated share of phrases two texts have in common, from 0 to 1. The smallest hashes of
    both texts together are a sample of all their phrases; two empty fingerprints are alike."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, hashes)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")
