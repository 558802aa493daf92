"""Hierarchical packing of tokenised documents into windows of several lengths.

Document pieces are routed to the smallest window length that holds them. Each length is
packed on its own, the longest first; what is missing in a long window is filled with pieces
of shorter lengths, the largest that fit first, and the last one is cut so that the window is
exactly full. Full windows of one length are gathered into step groups of equal token counts.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from array import array
from bisect import bisect_left, insort
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import prepare_texts

WINDOWS = (64, 128, 256, 512, 1024)
STEP_TOKENS = 8 * 1024
SEPARATOR = 0
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_id"]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Where a space stands between other white space, words can't be encoded one by one.
WHITE_RUN = re.compile(r"\s (?:\s|\Z)")
CACHED_WORDS = 300_000


def added_tokens(tokenizer_file: str) -> dict[str, int]:
    """Strings that the tokenizer takes out of a text before it encodes the rest, and their ids."""
    found = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))["added_tokens"]
    for token in found:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"added token {token['content']!r} depends on the text around it")
    return {token["content"]: token["id"] for token in found}


class WordIds(dict):
    """Token ids of words with the space before them, as packed 32-bit integers; bounded."""

    def __init__(self, ranks_file: str, added: dict[str, int]):
        import tiktoken
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.encoder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.added = {token: array("I", [i]).tobytes() for token, i in added.items()}
        # The longest token wins where several start.
        self.cuts = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.direct(" " + word)
        return ids

    def direct(self, text: str) -> bytes:
        return array("I", self.encoder.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text: those of added tokens, and of the parts between them."""
        if not any(token in text for token in self.added):
            return self.plain(text)
        parts = self.cuts.split(text)
        return b"".join(self.added[part] if i % 2 else self.plain(part) for i, part in enumerate(parts))

    def plain(self, text: str) -> bytes:
        """The ids of a text without added tokens. Token boundaries always fall before a single
        space, so words are looked up one by one; texts with runs of white space are encoded at
        once."""
        if WHITE_RUN.search(text):
            return self.direct(text)
        words = text.split(" ")
        return self.direct(words[0]) + b"".join(map(self.__getitem__, words[1:]))


class Shelf:
    """Pieces of one task that wait for a window, ordered by length."""

    def __init__(self):
        self.pieces: list[tuple[int, int, int, int]] = []
        self.tokens = 0

    def put(self, length: int, doc: int, start: int) -> None:
        if length:
            insort(self.pieces, (length, doc, start, 0))
            self.tokens += length

    def take(self, room: int) -> tuple[int, int, int]:
        """The longest piece that fits `room`, else the front part of the shortest one."""
        at = bisect_left(self.pieces, (room + 1,)) - 1
        length, doc, start, _ = self.pieces.pop(max(at, 0))
        self.tokens -= length
        if length > room:
            self.put(length - room, doc, start + room)
            length = room
        return length, doc, start


def fill_windows(shelf: Shelf, windows: tuple[int, ...], last: bool):
    """Yield (window, pieces) for as many full windows as the shelf allows.

    A window opens with a piece routed to its length and is filled from shorter ones. With
    `last`, everything left is cut into full windows; only what is shorter than the smallest
    window stays partly empty, once for each task.
    """
    for size, below in zip(reversed(windows), (*reversed(windows[:-1]), 0)):
        while shelf.tokens >= size and (last or shelf.pieces[-1][0] > below):
            room, inside = size, []
            while room:
                if inside:
                    length, doc, start = shelf.take(room)
                else:
                    length, doc, start = shelf.take(size)
                inside.append((doc, start, length))
                room -= length
            yield size, inside
    if last and shelf.tokens:
        inside = []
        while shelf.tokens:
            length, doc, start = shelf.take(windows[0])
            inside.append((doc, start, length))
        yield windows[-1], inside


def pack_documents(docs: DataFrame, ranks_file: str, windows: tuple[int, ...] = WINDOWS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pack `docs(doc_id, text)` into sequences; one row per piece of a document.

    A document is its token ids and one separator id 0. A null text counts as empty, a null
    doc_id stays null, repeated rows are packed once each, and other columns are ignored.
    Columns: the piece's `start` in its document, `length`, CRC-32 of its little-endian
    32-bit ids, the document's token count, the sequence and the piece's `offset` in it, the
    sequence's window length, and its step group (all windows of a group have one length and
    together `step_tokens` tokens).

    The ids are those of the tokenizer whose `.json` file lies beside `ranks_file`, in its
    default setting: its added tokens, such as <|endoftext|>, keep their own ids inside texts.

    Every task packs the documents it reads, so no text is shuffled; it holds one batch of
    documents and what waits for a window. Sequence ids depend only on the task's number and
    order, so a task that runs again gives the same rows.
    """
    prepare_texts(docs.sparkSession)
    largest = windows[-1]
    added = added_tokens(str(Path(ranks_file).with_suffix(".json")))

    def pack(batches):
        words = WordIds(ranks_file, added)
        base = TaskContext.get().partitionId() << 33
        shelf, made, ids, keys = Shelf(), 0, {}, {}
        groups = dict.fromkeys(windows, (0, 0))
        steps = 0

        def rows(filled):
            nonlocal made, steps
            out = []
            for window, inside in filled:
                step, used = groups[window]
                if not used:
                    step, steps = steps, steps + 1
                groups[window] = (step, (used + window) % step_tokens)
                offset = 0
                for doc, start, length in inside:
                    own = ids[doc]
                    crc = zlib.crc32(own[4 * start:4 * (start + length)])
                    out.append((keys[doc], start, length, crc, len(own) // 4, base + made, offset, window,
                                base + step))
                    offset += length
                made += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * len(COLUMNS))], COLUMNS)

        number = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                own = words.encode(text or "") + SEPARATOR.to_bytes(4, "little")
                ids[number], keys[number] = own, doc_id
                for start in range(0, len(own) // 4, largest):
                    shelf.put(min(largest, len(own) // 4 - start), number, start)
                number += 1
            yield rows(fill_windows(shelf, windows, last=False))
            waiting = {p[1] for p in shelf.pieces}
            ids = {k: v for k, v in ids.items() if k in waiting}
            keys = {k: v for k, v in keys.items() if k in waiting}
        yield rows(fill_windows(shelf, windows, last=True))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, ", ".join(f"{c} long" for c in COLUMNS))
