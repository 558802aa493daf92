"""Language-model scores against direct counts, on made-up texts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridcast.llm import scoring

SCHEMA = "doc_id long, text string, n int, key string, row string"


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


@pytest.fixture(params=[2_000_000, 50], ids=["all frequent", "most keys joined"])
def limits(request, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT", request.param)
    if request.param == 50:
        monkeypatch.setattr(scoring, "BLOCK", 700)


def test_scores(spark, texts, limits):
    rows = [(i, t, i % 4, "k", "r") for i, t in enumerate(texts)] + [(3, texts[3], 1, None, None), (None, "no id at all", 1, "k", "r")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = scoring.score_texts(docs, F.col("n") > 0).collect()
    assert len(found) == len(rows)
    counts = Counter(w for _, t, n, *_ in rows if n > 0 for w in tokens(t))
    total = sum(counts.values())
    expected = sorted(
        (-1 if i is None else i, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
         round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens(t)), 6)) for i, t, *_ in rows)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == expected
    assert {r["train_tokens"] for r in found} == {total}
    assert all(r["score"] < 0 for r in found)


def test_block_size_changes_no_score(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(i, t, i % 4, "k", "r") for i, t in enumerate(texts)], SCHEMA)
    whole = {r["doc_id"]: r["score"] for r in scoring.score_texts(docs, F.lit(True)).collect()}
    monkeypatch.setattr(scoring, "BLOCK", 64)
    monkeypatch.setattr(scoring, "FREQUENT", 20)
    assert {r["doc_id"]: r["score"] for r in scoring.score_texts(docs, F.lit(True)).collect()} == pytest.approx(whole)


def test_weights_follow_held_back_counts(spark):
    """Where longer contexts predict the held-back bytes, they get the weight; else they don't."""
    names = ["bucket", "back", *[f"q{i}" for i in range(scoring.ORDER + 1)]]
    sure = [(64, 10, 0.01, 0.9, *[0.0] * (scoring.ORDER - 1)), (70, 10, 0.01, 0.0, *[0.0] * (scoring.ORDER - 1))]
    mixed = [(80, 3, 1.0, 0.0, *[0.0] * (scoring.ORDER - 1)), (80, 1, 0.0, 1.0, *[0.0] * (scoring.ORDER - 1))]
    weights = scoring.learn_weights(spark.createDataFrame(sure + mixed, names))
    assert weights[64][1] > 0.99 and weights[70][0] == 1
    assert weights[80][:2] == pytest.approx([0.75, 0.25])


def test_learned_texts_are_likelier_and_probabilities_add_up(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "", "") for i, t in enumerate(texts)] + [(-1, "zq xj vvk qqz " * 20, 0, "", "")], SCHEMA)
    found = {r["doc_id"]: r for r in scoring.score_texts(docs, F.col("n") == 1).collect()}
    assert found[5]["score"] / len(texts[5]) > 2 * found[-1]["score"] / 280
    keys = docs.select("doc_id", F.lit(1).alias("role"), F.coalesce("text", F.lit("")).cast("binary").alias("data")).mapInArrow(
        scoring.count_keys, "key long, seen long, learned long, back long").where("key >= 0")
    shares = scoring.with_shares(keys)
    sums = shares.groupBy(F.shiftright("key", 8)).agg(*[F.sum(f"p{i}").alias(f"p{i}") for i in range(1, scoring.ORDER + 1)]).collect()
    assert all(r[f"p{scoring.ORDER}"] == pytest.approx(1) for r in sums)
    assert all(r[f"p{i}"] <= 1 + 1e-9 for r in sums for i in range(1, scoring.ORDER + 1))


def test_nothing_to_learn_from_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", 0, "", ""), (2, None, 0, "", "")], SCHEMA)
    found = {r["doc_id"]: r for r in scoring.score_texts(docs, F.col("n") == 1).collect()}
    assert found[1]["score"] == pytest.approx(5 * math.log10(1 / 256)) and found[1]["n_known"] == 0
    assert found[2]["n_tokens"] == 1 and found[2]["train_tokens"] == 0
    assert scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0
