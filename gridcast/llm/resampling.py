"""Choose the documents that look most like a target collection, by importance resampling.

Runs of words are hashed into buckets, and each bucket's gain tells how much more common it is in
the target than in the corpus. The gains form one array, so a document is scored by looking up its
buckets. Noise from the document's id turns the highest scores into a weighted draw without
replacement.

The cutoff is found without sorting all scores: a quantile sketch gives a bracket around it, exact
counts outside the bracket confirm or widen it, and only the scores inside are sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrays import constant_array
from gridcast.llm.storage import stored
from gridcast.session import prepare_session

BUCKETS = 10_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A word is a run of digits, lower-case letters and characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Relative rank error of the quantile sketch is one in this many rows.
ACCURACY = 10_000


def split_words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.filter(F.split(lower, BETWEEN, -1), lambda w: w != "")


def run_buckets(words: Column, shortest: int, longest: int) -> Column:
    """The buckets of all runs of `shortest` to `longest` neighbouring words, joined by one space."""
    def runs(n):
        if n == 1:
            return words
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))

    found = reduce(F.concat, [runs(n) for n in range(shortest, longest + 1)])
    return F.transform(found, lambda r: (F.crc32(r.cast("binary")) % BUCKETS).cast("int"))


def bucket_gains(corpus: DataFrame, target: DataFrame, shortest: int, longest: int) -> list[int]:
    """The gain of every bucket: 1000 times the natural logarithm of its share in the target
    texts over its share in the corpus, each smoothed by one, rounded down."""
    def counts(df):
        words = df.select(split_words(F.col("text")).alias("words"))
        return words.select(F.explode(run_buckets(F.col("words"), shortest, longest)).alias("bucket")).groupBy("bucket").count()

    own, aim = counts(corpus), counts(target).withColumnRenamed("count", "aim")
    # One row per bucket at most, whatever the size of the tables.
    found = {b: (s, t) for b, s, t in own.join(aim, "bucket", "full").select(
        "bucket", F.coalesce("count", F.lit(0)), F.coalesce("aim", F.lit(0))).collect()}
    all_own, all_aim = (sum(pair[i] for pair in found.values()) for i in (0, 1))
    rows = [(b, *found.get(b, (0, 0))) for b in range(BUCKETS)]
    share = ((F.col("t") + 1).cast("double") * F.lit(float(all_own + BUCKETS))) / ((F.col("s") + 1).cast("double") * F.lit(float(all_aim + BUCKETS)))
    gains = corpus.sparkSession.createDataFrame(rows, "b int, s long, t long").select("b", F.floor(1000 * F.log(share)))
    return [g for _, g in sorted(gains.collect())]


def weigh_documents(docs: DataFrame, target: DataFrame, seed: int, shortest: int, longest: int) -> DataFrame:
    """Per row of `docs`: `row`, `doc_id`, `n_words`, `n_features`, `weight`, `score`, `tie`."""
    array = constant_array(bucket_gains(docs, target, shortest, longest), "bigint")
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"),
        split_words(F.col("text")).alias("words"), noise.alias("noise"))
    found = words.select("row", "doc_id", "tie", "noise", F.size("words").cast("long").alias("n_words"),
                         run_buckets(F.col("words"), shortest, longest).alias("buckets"))
    weight = F.aggregate("buckets", F.lit(0).cast("long"), lambda total, b: total + F.get(array, b))
    return found.select(
        "row", "doc_id", "tie", "n_words", F.size("buckets").cast("long").alias("n_features"), weight.alias("weight"),
        (weight + F.floor(-1000 * F.log(-F.log((F.col("noise") + 0.5) / 4294967296)))).alias("score"))


def numbered(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add `rank`, 1, 2, 3... in the given order, to all rows. Spark sorts ranges of rows in
    separate tasks; the sizes of the ranges before its own complete a row's number."""
    place = F.monotonically_increasing_id()
    parts = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place))
    part = F.shiftright("place", 33)
    sizes = sorted(parts.groupBy(part.alias("part")).count().collect())
    before = [(p, sum(n for _, n in sizes[:i])) for i, (p, _) in enumerate(sizes)]
    starts = df.sparkSession.createDataFrame(before, "part long, start long")  # one row per task
    return parts.join(F.broadcast(starts), part == starts["part"]).withColumn(
        "rank", F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("part", "start", "place")


ORDER = [F.desc, F.asc_nulls_last, F.asc, F.asc]
KEYS = ["score", "doc_id", "tie", "row"]


def find_bracket(scores: DataFrame, total: int, wanted: int) -> tuple[int, int, int]:
    """Scores (low, high) between which the `wanted`-th highest lies, and how many are above."""
    width = 2 / ACCURACY
    while True:
        aim = 1 - wanted / total
        edges = [max(0.0, aim - width), min(1.0, aim + width)]
        low, high = scores.select(F.percentile_approx("score", edges, ACCURACY)).first()[0]
        if width >= 1:
            low, high = scores.agg(F.min("score"), F.max("score")).first()
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            return low, high, above
        width *= 4


def draw_best(scores: DataFrame, share: float) -> DataFrame:
    """The `share` of rows (rounded down) with the highest scores, ties to the smaller doc_id."""
    total = scores.count()
    wanted = int(total * share + 1e-9)
    if not wanted:
        return scores.limit(0)
    low, high, above = find_bracket(scores, total, wanted)
    inside = numbered(scores.where(F.col("score").between(low, high)).select(*KEYS), [f(k) for f, k in zip(ORDER, KEYS)])
    last = inside.where(F.col("rank") == wanted - above).select("score", "row").first()
    kept = inside.where((F.col("rank") <= wanted - above) & (F.col("score") == last["score"])).select("row")
    # Rows with the last score are told apart by the sort; all with a higher score are drawn.
    return scores.where(F.col("score") > last["score"]).unionByName(
        scores.where(F.col("score") == last["score"]).join(kept, "row", "left_semi"))


def resample_documents(docs: DataFrame, target: DataFrame, share: float = 0.1, least_words: int = 20,
                       seed: int = 2024, shortest: int = 1, longest: int = 1) -> DataFrame:
    """Draw the `share` of `docs(doc_id, text)` that fits the texts of `target(text)` best.

    Returns one row per input row: `doc_id`, `n_features` (runs of words), `weight` (the sum of
    their gains), `score` (weight and noise) and `rank` (1, 2, 3... among the drawn, else null).
    Only documents of at least `least_words` words take part. Null texts have no words; null ids
    share one noise value and come last among equal scores. Of rows equal in score and doc_id, a
    hash of the text decides. Other columns are ignored. An empty target gives every
    bucket a gain by its rarity in the corpus alone.
    """
    prepare_session(docs.sparkSession)
    scores = stored(weigh_documents(docs, target, seed, shortest, longest))
    drawn = draw_best(scores.where(F.col("n_words") >= least_words).select(*KEYS), share)
    ranks = numbered(drawn, [f(k) for f, k in zip(ORDER, KEYS)])
    return scores.join(ranks.select("row", "rank"), "row", "left").select("doc_id", "n_features", "weight", "score", "rank")
