"""Importance resampling against a direct computation, on made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from gridcast.llm import resampling

SCHEMA = "doc_id long, text string, score string, row string"


def buckets(text, shortest=1, longest=1):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i:i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def direct(docs, target, share, least, **lengths):
    own, aim = (Counter(b for t in side for b in buckets(t, **lengths)[1]) for side in ([t for _, t in docs], target))
    n, m = sum(own.values()), sum(aim.values())
    rows = []
    for i, text in docs:
        words, found = buckets(text, **lengths)
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * (n + 10000) / ((own[b] + 1) * (m + 10000)))) for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[:int(len(able) * share + 1e-9)])}
    return sorted((i, f, w, s, ranks.get(i)) for i, _, f, w, s in rows)


@pytest.mark.parametrize("lengths", [{}, {"shortest": 1, "longest": 2}])
def test_draw(spark, texts, lengths):
    docs = [(i, t) for i, t in enumerate(texts * 4)]
    target = [texts[8], "The RIVER of stone", None]
    df = spark.createDataFrame([(*d, "x", None) for d in docs], SCHEMA).repartition(5)
    found = resampling.resample_documents(df, spark.createDataFrame([(t,) for t in target], "text string"), 0.3, 20, **lengths)
    assert sorted(map(tuple, found.collect())) == direct(docs, target, 0.3, 20, **lengths)


def test_bracket_is_widened_until_it_holds_the_cutoff(spark, monkeypatch):
    monkeypatch.setattr(resampling, "ACCURACY", 50)
    scores = spark.range(5000).selectExpr("(id * 7919) % 997 as score", "id as doc_id", "0L as tie", "id as row")
    expected = sorted(((-(i * 7919 % 997), i) for i in range(5000)))
    for share in (0.0005, 0.1, 0.5, 1.0):
        drawn = resampling.draw_best(scores, share).collect()
        assert sorted((-r["score"], r["doc_id"]) for r in drawn) == expected[:int(5000 * share)]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    words = " ".join(["mill"] * 25)
    df = spark.createDataFrame([(1, words, "", "")] * 30 + [(None, words, "", ""), (None, None, "", "")], SCHEMA)
    target = df.select("text").limit(0)
    found = resampling.resample_documents(df, target, 0.5, 20).collect()
    assert len(found) == 32 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 16))
    assert resampling.resample_documents(df.limit(0), target).count() == 0
