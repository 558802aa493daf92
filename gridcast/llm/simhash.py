"""Near-duplicate documents by SimHash, matched through anchor points of a covering code.

Every document gets a 64-bit fingerprint, and documents link when at most two bits differ. Two
such fingerprints differ by at most one bit in one of their halves. The anchors of a half are
the words of a code that has a word within one bit of any 32-bit value. Each half is copied to
all anchors within that radius plus the one bit allowed, so a linked pair always meets at an
anchor, and fingerprints are compared only there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import prepare_texts
from gridcast.llm.components import connected_components
from gridcast.llm.storage import stored

WORDS = 3
DISTANCE = 2
SEED = 42
VOTES = 1 << 16
# Fingerprints compared pairwise at one anchor; fuller anchors are split exactly.
AT_ANCHOR = 256


def fingerprint(text: str | None, words: int = WORDS) -> bytes:
    """The 64-bit SimHash of a whole text, big-endian.

    A-Z are lower-cased and words end at ASCII white space. A bit is 1 if it is set in more than
    half of the hashes of all word shingles, repeats included. A text with fewer words is one
    shingle; one without words has fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return bytes(8)
    shingles = [b" ".join(s) for s in zip(*(found[i:] for i in range(words)))] or [b" ".join(found)]
    ones = np.zeros(64, np.int64)
    for start in range(0, len(shingles), VOTES):
        digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles[start:start + VOTES]])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(shingles)).tobytes()


def anchor_flips() -> list[np.ndarray]:
    """For each syndrome of the 31-bit Hamming code, the bits to flip to reach every anchor at
    most two bits away. The 32nd bit belongs to the anchor as it is."""
    top = 1 << 31
    flips = [np.array([0, top], np.uint32)]
    for s in range(1, 32):
        one = 1 << (s - 1)
        pairs = [(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, 32) if i < i ^ s]
        flips.append(np.array([one, one | top, *pairs], np.uint32))
    return flips


def nearby_anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors for an array of 32-bit values."""
    syndrome = np.zeros(len(half), np.uint32)
    for bit in range(31):
        syndrome ^= np.where(half >> np.uint32(bit) & np.uint32(1), np.uint32(bit + 1), np.uint32(0))
    rows, anchors = [], []
    for s, flips in enumerate(anchor_flips()):
        at = np.flatnonzero(syndrome == s)
        rows.append(np.repeat(at, len(flips)))
        anchors.append((half[at][:, None] ^ flips).ravel())
    return np.concatenate(rows), np.concatenate(anchors)


def linked(prints: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of 64-bit values that differ in at most `distance` bits."""
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= distance)
    return a[a < b], b[a < b]


def anchor_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the documents `first` of distinct `prints(print, first)`: enough of
    them to connect all fingerprints that are linked."""
    def spread(batches):
        for batch in batches:
            values = batch["print"].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for side in range(2):
                half = (values >> np.uint64(32 * side)).astype(np.uint32)
                rows, anchors = nearby_anchors(half)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.astype(np.int64) * 2 + side), batch["print"].take(pa.array(rows)),
                     batch["first"].take(pa.array(rows))], ["anchor", "print", "first"])

    at = prints.mapInArrow(spread, "anchor long, print long, first long")
    sizes = at.groupBy("anchor").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(at.join(sizes.hint("merge"), "anchor"))

    def compare(frames):
        for frame in frames:
            pairs = [(np.empty(0, np.int64),) * 2]
            for group in frame["group"]:
                values = np.array([g["print"] for g in group], np.int64).view(np.uint64)
                first = np.array([g["first"] for g in group], np.int64)
                a, b = linked(values)
                pairs.append((first[a], first[b]))
            yield pd.DataFrame({"a": np.concatenate([p[0] for p in pairs]), "b": np.concatenate([p[1] for p in pairs])})

    member = F.struct("print", "first")
    few = (shared.where(F.col("size") <= AT_ANCHOR).groupBy("anchor").agg(F.collect_list(member).alias("group"))
           .select("group").mapInPandas(compare, "a long, b long"))
    # At a fuller anchor, each fingerprint goes to the 65 values within one bit of it. Those that
    # meet there are linked, at most 65 of them, and every linked pair has such a value between.
    bits = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    between = (shared.where(F.col("size") > AT_ANCHOR).select("print", "first").distinct()
               .withColumn("middle", F.explode(F.transform(bits, lambda b: F.col("print").bitwiseXOR(b)))))
    many = (between.groupBy("middle").agg(F.min("first").alias("b"), F.collect_set("first").alias("all"))
            .where(F.size("all") > 1).select(F.explode("all").alias("a"), "b"))
    return few.unionByName(many).where("a != b").distinct()


def simhash_groups(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Group `docs(doc_id, text)` by linked fingerprints.

    Returns `doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id`, the smallest
    doc_id reachable through links, itself included. Equal fingerprints are always linked, those
    of texts without words too. A null doc_id stays null and never names a component unless its
    component has no other. Repeated rows stay. Other columns are ignored. Fingerprints and links
    are joined by sorting, never broadcast: the driver's memory does not grow with the documents.
    """
    prepare_texts(docs.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([int.from_bytes(fingerprint(t, words), "big", signed=True) for t in texts], dtype="int64")

    found = stored(docs.select(F.col("doc_id").cast("long"), prints("text").alias("print")))
    distinct = stored(found.groupBy("print").agg(F.min("doc_id").alias("first")))
    components = connected_components(anchor_links(distinct.where("first is not null")))
    named = distinct.join(components.hint("merge"), distinct["first"] == components["node"], "left").select(
        "print", F.coalesce("component", "first").alias("component_id"))
    return found.join(stored(named).hint("merge"), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
