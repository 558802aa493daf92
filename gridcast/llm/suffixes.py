"""Removal of byte strings that repeat across a corpus, by hash-compared suffix sorting.

A byte goes if a string of `LENGTH` bytes covers it that also starts earlier in the corpus.
Sorting all suffixes of a corpus isn't possible in one place, so the work is first divided by
content. Each window of `LENGTH` bytes has an anchor: its leftmost `GRAM`-byte string with the
lowest hash. Equal windows have equal anchors, so only places that share an anchor need to be
compared, and most strings of a corpus occur once and drop out at this step.

Places with the same anchor and the same surroundings are copies. The surroundings that differ
are sorted by suffix: prefix polynomial hashes and a binary search find how far two suffixes
agree, and a merge sort orders them with a logarithmic number of hash comparisons each.
Agreements are then verified on the bytes.
"""

from __future__ import annotations

from functools import cmp_to_key, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import prepare_texts
from gridcast.llm.storage import stored

LENGTH = 100
GRAM = 32
BLOCK = 1 << 20
# Different surroundings of one anchor that one task sorts; more are compared window by window.
AT_ANCHOR = 100
# Tasks that share the surroundings of one crowded anchor, and windows that each remembers.
TASKS_PER_ANCHOR = 16
HELD_WINDOWS = 200_000
MASK = (1 << 64) - 1
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# A place is ordered by doc_id, then by this number: the text's checksum of 32 bits, which tells
# texts with the same doc_id apart, and 31 bits for the byte offset, as many as a text can have.
OFFSET_BITS = 31


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Powers:
    """Powers of the hash bases and of their inverses modulo 2**64."""

    def __init__(self, size: int):
        def run(base):
            out = np.full(size, base, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        self.up = [run(b) for b in BASES]
        self.down = [run(pow(b, -1, 1 << 64)) for b in BASES]
        self.codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x94D049BB133111EB))

    def prefixes(self, coded: np.ndarray, which: int) -> np.ndarray:
        """Polynomial hashes of all prefixes; the hash of a substring is a difference of two,
        divided by the power at its start."""
        out = np.zeros(len(coded) + 1, np.uint64)
        np.cumsum(coded * self.up[which][:len(coded)], out=out[1:])
        return out


def find_anchors(data: np.ndarray, ends: np.ndarray, powers: Powers):
    """Anchors of all windows of the texts that `data` joins, each text at least LENGTH long.

    Returns, per run of windows with one anchor: the run's first window, its number of windows,
    the anchor's offset from the first, and its hash.
    """
    width = LENGTH - GRAM + 1
    first = powers.prefixes(powers.codes[data], 0)
    grams = (first[GRAM:] - first[:-GRAM]) * powers.down[0][:len(data) - GRAM + 1]
    # The position in the low bits makes the leftmost of equal grams the lowest.
    low = np.uint64(2 * BLOCK - 1)
    order = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    padded = np.concatenate([order, np.full(-len(order) % width, MASK, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - LENGTH + 1
    anchor = (np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows]) & low).astype(np.int64)
    inside = np.ones(windows, bool)
    for end in ends[:-1]:
        inside[end - LENGTH + 1:end] = False
    at = np.flatnonzero(inside)
    anchor = anchor[at]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)])
    start, n = at[new], np.diff(np.r_[new, len(at)])
    return start, n, anchor[new] - start, mix(grams[anchor[new]])


def hash_around(data: np.ndarray, start: np.ndarray, n: np.ndarray, lead: np.ndarray, powers: Powers) -> np.ndarray:
    """A second hash of all bytes that each run of windows covers, and of where its anchor is."""
    second = powers.prefixes(powers.codes[data], 1)
    covered = (second[start + n - 1 + LENGTH] - second[start]) * powers.down[1][start]
    return mix(covered ^ mix((lead * 128 + n).astype(np.uint64)))


def anchor_rows(batches, places: bool = True):
    """Anchors of all texts in blocks of bounded size; a longer text is cut into overlapping
    parts that share no window. Without `places`, only the anchors' hashes."""
    powers = Powers(2 * BLOCK)
    names = ["anchor", "around", "doc", "at", "n", "lead"]

    def block(parts):
        ends = np.cumsum([len(p[2]) for p in parts])
        data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
        start, n, lead, gram = find_anchors(data, ends, powers)
        if not places:
            return pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64))], names[:1])
        around = hash_around(data, start, n, lead, powers)
        part = np.searchsorted(ends, start, side="right")
        begins = np.r_[0, ends[:-1]]
        doc = np.array([p[0] for p in parts], np.int64)[part]
        at = np.array([p[1] for p in parts], np.int64)[part] + start - begins[part]
        return pa.RecordBatch.from_arrays(
            [pa.array(gram.view(np.int64)), pa.array(around.view(np.int64)), pa.array(doc), pa.array(at),
             pa.array(n.astype(np.int32)), pa.array(lead.astype(np.int32))], names)

    parts, size = [], 0
    for batch in batches:
        for doc, place, data in zip(*(batch[c].to_pylist() for c in ("doc", "place", "data"))):
            for cut in range(0, len(data) - LENGTH + 1, BLOCK - LENGTH + 1):
                part = data[cut:cut + BLOCK]
                if size + len(part) > BLOCK:
                    yield block(parts)
                    parts, size = [], 0
                parts.append((doc, place + cut, part))
                size += len(part)
    if parts:
        yield block(parts)


class Place:
    """Bytes around an anchor: their position in the corpus, the anchor's offset in them, and
    prefix hashes of the suffix that starts at the anchor."""

    __slots__ = ("doc", "at", "lead", "data", "tail", "hashes")

    def __init__(self, doc: int, at: int, lead: int, data: bytes, hashes: memoryview | None = None):
        self.doc, self.at, self.lead, self.data = doc, at, lead, data
        self.tail = data[lead:]
        self.hashes = suffix_hashes([self.tail], Powers(LENGTH))[0] if hashes is None else hashes


def suffix_hashes(tails: list[bytes], powers: Powers) -> list[memoryview]:
    """Polynomial hashes of all prefixes of each suffix, the empty one first."""
    padded = np.frombuffer(b"".join(t.ljust(LENGTH, b"\0") for t in tails), np.uint8).reshape(-1, LENGTH)
    out = np.zeros((len(tails), LENGTH + 1), np.uint64)
    np.cumsum(powers.codes[padded] * powers.up[0][:LENGTH], axis=1, out=out[:, 1:])
    return list(map(memoryview, out))


def agreement(a: Place, b: Place) -> int:
    """How many bytes from the anchor on are equal, by binary search on prefix hashes."""
    low, high = 0, min(len(a.tail), len(b.tail))
    while low < high:
        middle = (low + high + 1) // 2
        if a.hashes[middle] == b.hashes[middle]:
            low = middle
        else:
            high = middle - 1
    return low


def compare_suffixes(a: Place, b: Place) -> int:
    n = agreement(a, b)
    x, y = a.tail[n:n + 1], b.tail[n:n + 1]
    return (x > y) - (x < y)


def verified_agreement(a: Place, b: Place) -> int:
    """Like `agreement`, checked on the bytes; a hash collision only costs a direct comparison."""
    n = agreement(a, b)
    if a.tail[:n] == b.tail[:n]:
        return n
    return next(i for i in range(n) if a.tail[i] != b.tail[i])


def repeated_windows(places: list[Place]):
    """Runs (doc, at, n) of windows that also start earlier at another of these places.

    In suffix order, the places that agree on the next r bytes stand together. Two windows are
    equal if their places do so for what lies behind the anchor and the bytes before it agree.
    """
    places.sort(key=cmp_to_key(compare_suffixes))
    first: dict[tuple[int, bytes], tuple[int, int]] = {}
    heads = [0] * (LENGTH + 1)
    windows = []
    for i, p in enumerate(places):
        if i:
            n = verified_agreement(places[i - 1], p)
            heads[n + 1:] = [i] * (LENGTH - n)
        keys = [(heads[LENGTH - p.lead + start], p.data[start:p.lead]) for start in range(len(p.data) - LENGTH + 1)]
        windows.append(keys)
        for start, key in enumerate(keys):
            here = (p.doc, p.at + start)
            if first.setdefault(key, here) > here:
                first[key] = here
    for p, keys in zip(places, windows):
        start = None
        for i, key in enumerate([*keys, None]):
            again = key is not None and first[key] < (p.doc, p.at + i)
            if again and start is None:
                start = i
            elif not again and start is not None:
                yield p.doc, p.at + start, i - start
                start = None


RUNS = ["doc", "at", "n"]


def run_batch(rows) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], RUNS)


def sort_places(batches):
    """Repeated windows of places that arrive ordered by anchor."""
    powers = Powers(LENGTH)

    def places():
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in ("anchor", "doc", "at", "lead", "data"))))
            if rows:
                hashes = suffix_hashes([data[lead:] for *_, lead, data in rows], powers)
                yield from ((*row, own) for row, own in zip(rows, hashes))

    out = []
    for _, group in groupby(places(), key=lambda row: row[0]):
        out.extend(repeated_windows([Place(*row[1:]) for row in group]))
        if len(out) > 10_000:
            yield run_batch(out)
            out = []
    yield run_batch(out)


def single_windows(batches):
    """The 128-bit hash and position of every window of places with crowded anchors.

    Of equal windows that a task meets, only the first place is passed on as `window`; the others
    are known to repeat and come out as finished runs, with a null `window`. The memory of places
    is emptied when it is full, which only passes more windows on.
    """
    first: dict[bytes, tuple[int, int]] = {}

    def rows(found):
        columns = list(zip(*found)) if found else [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.binary()), *[pa.array(c, pa.int64()) for c in columns[1:]]], ["window", *RUNS])

    def emptied():
        out = rows([(window, *here, 1) for window, here in first.items()])
        first.clear()
        return out

    for batch in batches:
        again = []
        for doc, at, data in zip(*(batch[c].to_pylist() for c in ("doc", "at", "data"))):
            for i in range(len(data) - LENGTH + 1):
                here = (doc, at + i)
                window = xxhash.xxh3_128_digest(data[i:i + LENGTH])
                held = first.setdefault(window, here)
                if held == here:
                    continue
                first[window], later = min(held, here), max(held, here)
                if again and again[-1][1] == later[0] and again[-1][2] + again[-1][3] == later[1]:
                    again[-1][3] += 1
                else:
                    again.append([None, *later, 1])
        yield rows(again)
        if len(first) >= HELD_WINDOWS:
            yield emptied()
    yield emptied()


def not_first(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose keys also occur at an earlier place, and the first place of all keys."""
    place = F.struct(*[c for c in ("doc", "at", "n", "lead") if c in rows.columns])
    # Written first, so that Spark can split the join where one key has very many rows.
    first = stored(rows.groupBy(*keys).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")))
    again = rows.join(first.where("copies > 1").select(*keys, "first"), keys).where(
        (F.col("doc") != F.col("first.doc")) | (F.col("at") != F.col("first.at")))
    return again.select("doc", "at", F.col("n").cast("long").alias("n")), first


def row_keys() -> tuple[Column, Column]:
    """The number that orders a row's text, and the one that tells it from others with that number.

    A text without doc_id takes 62 bits of its own hash, below all ids that aren't hugely negative;
    the second number comes from a checksum of the text."""
    text = F.coalesce("text", F.lit(""))
    own = F.shiftrightunsigned(F.xxhash64(text), 2) - F.lit((1 << 63) - 1) - 1
    return F.coalesce(F.col("doc_id").cast("long"), own), F.crc32(text.cast("binary"))


def keyed(docs: DataFrame) -> DataFrame:
    """`doc`, `place` and bytes of each row; see OFFSET_BITS."""
    doc, version = row_keys()
    return docs.select(doc.alias("doc"), F.shiftleft(version, OFFSET_BITS).alias("place"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("data"))


def repeats(docs: DataFrame) -> DataFrame:
    """Runs of repeated windows in `docs(doc_id, text)`: `doc`, `at` (see OFFSET_BITS), `n`."""
    texts = keyed(docs).where(F.length("data") >= LENGTH)
    shared = stored(texts.mapInArrow(partial(anchor_rows, places=False), "anchor long").groupBy("anchor")
                    .agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("anchor"))
    anchors = texts.mapInArrow(anchor_rows, "anchor long, around long, doc long, at long, n int, lead int")
    places = stored(anchors.join(shared, "anchor"))
    copies, first = not_first(places, ["anchor", "around"])

    # One place of each surroundings is left; anchors with only one are done.
    first = first.select("anchor", "first.*")
    kinds = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = (first.join(kinds, "anchor").groupBy("doc", F.shiftright("at", OFFSET_BITS).alias("version"))
              .agg(F.collect_list(F.struct("anchor", "at", "n", "lead", (F.col("kinds") > AT_ANCHOR).alias("crowded"))).alias("wanted")))
    offset = (F.col("w.at") - F.col("place") + 1).cast("int")
    around = stored(
        texts.withColumn("version", F.shiftright("place", OFFSET_BITS)).join(wanted, ["doc", "version"])
        .select("doc", "place", "data", F.explode("wanted").alias("w"))
        .select("w.anchor", "doc", "w.at", "w.lead", F.substring("data", offset, F.col("w.n") + LENGTH - 1).alias("data"),
                "w.crowded"))
    sorted_runs = (around.where("not crowded").repartition("anchor").sortWithinPartitions("anchor")
                   .mapInArrow(sort_places, "doc long, at long, n long"))
    # Equal windows have equal anchors. A crowded anchor is dealt to several tasks, and each passes
    # on one place per window, so that few rows are left to compare between tasks.
    windows = stored(around.where("crowded").repartition("anchor", F.pmod(F.xxhash64("doc"), F.lit(TASKS_PER_ANCHOR)))
                     .mapInArrow(single_windows, "window binary, doc long, at long, n long"))
    crowded_runs, _ = not_first(windows.where("window is not null"), ["window"])
    return (copies.unionByName(sorted_runs).unionByName(crowded_runs)
            .unionByName(windows.where("window is null").select(*RUNS)))


# Joins runs of windows, in order, into byte spans (start, end) that don't touch.
SPANS = f"""
aggregate(array_sort(runs), cast(array() as array<struct<start: bigint, end: bigint>>), (spans, r) ->
  if(size(spans) > 0 and r.at <= spans[size(spans) - 1].end,
     concat(slice(spans, 1, size(spans) - 1), array(named_struct(
       'start', spans[size(spans) - 1].start, 'end', greatest(spans[size(spans) - 1].end, r.at + r.n + {LENGTH - 1})))),
     concat(spans, array(named_struct('start', r.at, 'end', r.at + r.n + {LENGTH - 1})))))
"""


def find_repeats(docs: DataFrame) -> DataFrame:
    """Add `repeated` to `docs(doc_id, text, ...)`: the spans (start, end) of UTF-8 bytes to
    remove, in order, not touching each other.

    Texts are ordered by doc_id (null first); strings don't cross texts and are judged on the
    input. A null text counts as empty. Rows equal in doc_id and text count as one text and get
    the same spans; other texts with a repeated or null doc_id are told apart by hashes. An existing
    column `repeated` is replaced, other columns are kept.
    """
    prepare_texts(docs.sparkSession)
    docs = docs.drop("repeated")
    base = F.shiftleft("version", OFFSET_BITS)
    runs = (repeats(docs.select("doc_id", "text")).groupBy("doc", F.shiftright("at", OFFSET_BITS).alias("version"))
            .agg(F.collect_list(F.struct("at", "n")).alias("runs"))
            .withColumn("runs", F.transform("runs", lambda r: F.struct((r["at"] - base).alias("at"), r["n"].alias("n"))))
            .select("doc", "version", F.expr(SPANS).alias("repeated")))
    doc, version = row_keys()
    rows = docs.select(F.struct("*").alias("docs"), doc.alias("doc"), version.alias("version"))
    return rows.join(runs, ["doc", "version"], "left").select(
        *[F.col(f"docs.`{c}`") for c in docs.columns],
        F.coalesce("repeated", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("repeated"))


def without_spans(data: Column, spans: Column) -> Column:
    """The bytes outside the spans, concatenated."""
    def cut(start, end):
        return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))

    inner = F.transform(spans, lambda s, i: cut(F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(F.lit(0)), s["start"]))
    last = F.when(F.size(spans) > 0, F.element_at(spans, -1)["end"]).otherwise(F.lit(0))
    return F.unhex(F.concat(F.array_join(F.transform(inner, lambda part: F.hex(part)), ""),
                            F.hex(cut(last, F.octet_length(data).cast("long")))))


def whole_characters(data: Column, spans: Column) -> Column:
    """Shrink spans so that no UTF-8 character is cut."""
    def later(at):
        return F.length(F.regexp_extract(F.hex(F.substring(data, (at + 1).cast("int"), F.lit(3))), "^([89AB].)*", 0)) / 2

    def earlier(at):
        split = F.hex(F.substring(data, (at + 1).cast("int"), F.lit(1))).rlike("^[89AB]")
        before = F.hex(F.substring(data, F.greatest(at - 2, F.lit(1)).cast("int"), F.least(at, F.lit(3)).cast("int")))
        return F.when(split, F.length(F.regexp_extract(before, "([89AB].)*$", 0)) / 2 + 1).otherwise(0)

    moved = F.transform(spans, lambda s: F.struct(
        (s["start"] + later(s["start"])).cast("long").alias("start"), (s["end"] - earlier(s["end"])).cast("long").alias("end")))
    return F.filter(moved, lambda s: s["start"] < s["end"])


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document, how many bytes are removed in how many runs, and a digest of the rest."""
    found = find_repeats(docs.select("doc_id", "text")).withColumn("data", F.coalesce("text", F.lit("")).cast("binary"))
    removed = F.aggregate("repeated", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.octet_length("data").cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("repeated").cast("long").alias("n_spans"),
        F.sha2(without_spans(F.col("data"), F.col("repeated")), 256).alias("kept_sha256"))
