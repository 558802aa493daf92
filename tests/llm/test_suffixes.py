import hashlib

import pytest
from pyspark.sql import functions as F

from gridcast.llm import suffixes


def brute_force(rows):
    """Removed spans by looking every string up in order of doc_id and offset."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = [False] * len(data)
        for i in range(len(data) - suffixes.LENGTH + 1):
            if seen.setdefault(data[i:i + suffixes.LENGTH], (doc_id, i)) != (doc_id, i):
                removed[i:i + suffixes.LENGTH] = [True] * suffixes.LENGTH
        kept = bytes(b for b, gone in zip(data, removed) if not gone)
        runs = sum(gone and not (i and removed[i - 1]) for i, gone in enumerate(removed))
        out[doc_id] = (len(data), sum(removed), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("crowded", [100, 2])
def test_removal_equals_brute_force(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(suffixes, "AT_ANCHOR", crowded)
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, repeated string").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in suffixes.repeat_report(docs).collect()}
    assert found == brute_force(rows)
    assert sum(r[1] for r in found.values()) > 1000


def test_long_texts_are_cut_without_losing_windows(spark, texts, monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK", 1024)
    rows = [(i, t) for i, t in enumerate(texts)]
    found = suffixes.repeat_report(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == brute_force(rows)


def test_repeated_rows_and_null_ids(spark):
    text, other = "0123456789" * 3 + "q" * 90 + "z", "w" * 50 + "q" * 150
    rows = [(None, text), (1, text), (1, text), (1, other), (2, "")]
    found = suffixes.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {(r.doc_id, r.text): [tuple(s) for s in r.repeated] for r in found}
    assert len(found) == 5
    assert spans[None, text] == [] and spans[1, text] == [(0, len(text))]
    assert spans[2, ""] == []
    assert suffixes.repeat_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_hash_collision_is_noticed():
    a = suffixes.Place(1, 0, 0, b"a" * 100)
    b = suffixes.Place(2, 0, 0, b"a" * 60 + b"b" * 40)
    b.hashes = a.hashes  # made up: as if both suffixes had equal hashes
    assert suffixes.agreement(a, b) == 100 and suffixes.verified_agreement(a, b) == 60


def test_spans_keep_whole_characters(spark):
    row = spark.createDataFrame([("aé北b",)], "text string").select(F.col("text").cast("binary").alias("d")).select(
        suffixes.whole_characters(F.col("d"), F.array(*[F.struct(F.lit(s).cast("long").alias("start"), F.lit(e).cast("long").alias("end"))
                                                       for s, e in ((0, 2), (2, 6), (4, 5), (1, 7))])).alias("s")).first()
    assert [tuple(s) for s in row.s] == [(0, 1), (3, 6), (1, 7)]


def test_texts_without_ids_lose_only_what_repeats(spark):
    """Made-up texts that share a passage; their own words must stay."""
    passage = " ".join(f"shared{i}" for i in range(20))
    docs = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, null, 7L) as doc_id", f"concat(sha2(string(id), 512), ' {passage} ', sha2(string(-id - 1), 512)) as text", "1 as doc", "2 as version")
    found = suffixes.find_repeats(docs)
    assert found.columns == ["doc_id", "text", "doc", "version", "repeated"]
    start, end = 128, 128 + len(passage) + 2
    # A few neighbouring digits agree with those of some earlier text by chance.
    wrong = found.where(F.exists("repeated", lambda s: (s["start"] < start - 8) | (s["end"] > end + 8))).count()
    assert wrong == 0 and found.where("size(repeated) = 1").count() == 19_999
