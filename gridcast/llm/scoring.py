"""Language-model scores of texts, by deleted interpolation of byte n-grams.

Texts are lower-cased (A to Z) and spelled as their words, a space after each, and one end mark.
The probability of a byte after the bytes before it mixes the relative frequencies of all n-gram
lengths up to `ORDER`. How much each length counts depends on how often its context was seen:
contexts fall into buckets by frequency, and the weights of each bucket are learned by
expectation-maximisation on the counts of held-back texts. An n-gram of up to 7 bytes fits in one
integer, so counts are exact and cheap to shuffle.

All statistics cover all texts. Frequent n-grams and words are looked up in a table sent to all
tasks. No more than `FREQUENT` keys can each hold a share of 1/`FREQUENT` of all places, which
bounds that table and also the share that any remaining key has in the join.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from gridcast.llm.arrays import constant_array
from gridcast.llm.batches import prepare_texts
from gridcast.llm.storage import stored

ORDER = 6
FREQUENT = 2_000_000
HELD_BACK = 10
ROUNDS = 12
BLOCK = 1 << 21
END = b"\n"
SPACE = re.compile(rb"[\t-\r ]")
# Keys of words are negative hashes, those of n-grams are at most 7 bytes. Keys from here on
# belong to neither; they spread the sums of whole texts over the tasks of a join.
NO_KEY = 1 << 56


def parts_of(data: bytes):
    """Cut a long text between words; yields each part and whether it is the last."""
    start = 0
    while len(data) - start > BLOCK:
        gap = SPACE.search(data, start + BLOCK)
        if gap is None:
            break
        yield data[start:gap.end()], False
        start = gap.end()
    yield data[start:], True


def blocks(batches):
    """Texts in blocks of bounded size, as (rows, keys, owner, words): the key of every n-gram
    and then of every word, the position of its text in `rows`, and how many keys are words.

    Rows are (number in the task, doc_id, role); a long text takes part in several blocks.
    """
    lead = END * (ORDER - 1)

    def block(rows, spelled, owners, words):
        data = np.frombuffer(b"".join(spelled), np.uint8).astype(np.uint64)
        sizes = np.array([len(s) for s in spelled])
        grams = data.copy()
        for i in range(1, ORDER):
            grams[i:] |= data[:-i] << np.uint64(8 * i)
        inside = np.ones(len(data), bool)
        inside[((np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER - 1)).ravel()] = False
        hashes = np.concatenate([w for _, w in words]) | np.uint64(1 << 63)
        owner = np.concatenate([np.repeat(owners, sizes)[inside], np.repeat([o for o, _ in words], [len(w) for _, w in words])])
        return rows, np.concatenate([grams[inside], hashes]).view(np.int64), owner.astype(np.int64), len(hashes)

    rows, spelled, owners, words, size, number = [], [], [], [], 0, 0
    for batch in batches:
        for doc_id, role, data in zip(*(batch[c].to_pylist() for c in ("doc_id", "role", "data"))):
            before = lead
            for part, last in parts_of(data):
                tokens = part.lower().split()
                text = before + b" ".join([*tokens, END if last else b""])
                before = text[-len(lead):]
                tokens += [END] * last
                if not rows or rows[-1][0] != number:
                    rows.append((number, doc_id, role))
                words.append((len(rows) - 1, np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))))
                for cut in range(0, len(text) - len(lead), BLOCK):
                    piece = text[cut:cut + BLOCK + len(lead)]
                    spelled.append(piece)
                    owners.append(len(rows) - 1)
                    size += len(piece)
                    if size >= BLOCK:
                        yield block(rows, spelled, owners, words)
                        rows, spelled, owners, size = [(number, doc_id, role)], [], [], 0
                        words = [(0, np.zeros(0, np.uint64))]
            number += 1
    if spelled:
        yield block(rows, spelled, owners, words)


def count_keys(batches):
    """How often each key occurs in all texts, in those to learn from, and in those held back."""
    for rows, keys, owner, _ in blocks(batches):
        role = np.array([r[2] for r in rows])[owner]
        for part in np.unique(role):
            unique, n = np.unique(keys[role == part], return_counts=True)
            counts = [n if part >= least else np.zeros(len(n), np.int64) for least in (0, 1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (unique, *counts)], ["key", "seen", "learned", "back"])


def ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def with_shares(counts: DataFrame) -> DataFrame:
    """Add to every n-gram the relative frequencies of its last byte after each length of context:
    `p0` (all bytes alike), `p1`, ... from all learned texts, `q0`, ... without the held-back ones.
    `p_bucket` and `q_bucket` tell how often the longest known context was seen.

    An n-gram has at most 256 continuations and 256 extensions, so no window or join key is crowded.
    """
    found = None
    for n in range(1, ORDER + 1):
        own = counts.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * n) - 1)).alias("key")).agg(
            *[F.sum(c).alias(c) for c in ("seen", "learned", "back")])
        context = Window.partitionBy(F.shiftright("key", 8))
        own = own.select("*", F.sum("learned").over(context).alias("p_all"), F.sum(F.col("learned") - F.col("back")).over(context).alias("q_all"))
        shorter = found if n > 1 else counts.sparkSession.range(1).select(
            F.col("id").alias("shorter"), *[F.lit(1 / 256).alias(f"{s}0") for s in "pq"], *[F.lit(0).alias(f"{s}_bucket") for s in "pq"])
        joined = own.withColumn("shorter", F.col("key").bitwiseAND(F.lit((1 << 8 * (n - 1)) - 1))).join(shorter, "shorter")
        found = joined.select(
            F.col("key").alias("shorter"), *([] if n < ORDER else ["seen", "learned", "back"]),
            *[f"{s}{i}" for s in "pq" for i in range(n)],
            ratio(F.col("learned"), F.col("p_all")).alias(f"p{n}"), ratio(F.col("learned") - F.col("back"), F.col("q_all")).alias(f"q{n}"),
            *[F.when(F.col(f"{s}_all") > 0, n * 64 + F.floor(F.log2(f"{s}_all"))).otherwise(F.col(f"{s}_bucket")).cast("int").alias(f"{s}_bucket")
              for s in "pq"])
    return found.withColumnRenamed("shorter", "key")


def learn_weights(back: DataFrame) -> dict[int, list[float]]:
    """For each bucket of contexts, the weights of all n-gram lengths that make the held-back
    counts most likely. `back` holds `bucket`, `back` and `q0`, `q1`, ...; each round reads it once
    and gathers one sum per bucket and length."""
    weights = {b: even_weights(b) for b, in back.select("bucket").distinct().collect()}
    for _ in range(ROUNDS if weights else 0):
        parts = weighted(back, "q", "bucket", weights)
        sums = parts.groupBy("bucket").agg(*[F.expr(f"sum(back * s{i} / total)") for i in range(ORDER + 1)])
        weights = {b: [s / sum(found) for s in found] for b, *found in sums.collect()}
    return weights


def even_weights(bucket: int) -> list[float]:
    known = bucket // 64 + 1
    return [1 / known if i < known else 0.0 for i in range(ORDER + 1)]


def weighted(df: DataFrame, prefix: str, bucket: str, weights: dict[int, list[float]]) -> DataFrame:
    """Add `s0`, `s1`, ..., the share of each n-gram length times its weight in the row's bucket,
    and their `total`, which is the probability."""
    table = [weights.get(b) or even_weights(b) for b in range(64 * (ORDER + 1))]
    parts = {f"s{i}": F.col(f"{prefix}{i}") * F.get(constant_array([w[i] for w in table], "double"), F.col(bucket)) for i in range(ORDER + 1)}
    return df.withColumns(parts).withColumn("total", F.expr(" + ".join(parts)))


class Positions:
    """Finds the positions of many keys at once in tables of one slot per hash; keys whose slot is
    taken go to the next, smaller table."""

    def __init__(self, keys: np.ndarray):
        self.tables = []
        left = np.arange(len(keys))
        while len(left):
            bits, multiplier = int(2 * len(left)).bit_length(), np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables))
            slots = self.slots(keys[left], bits, multiplier)
            places = np.full(1 << bits, -1, np.int64)
            places[slots] = left
            held = np.where(places >= 0, keys[places], NO_KEY)
            self.tables.append((bits, multiplier, places, held))
            left = left[places[slots] != left]

    @staticmethod
    def slots(keys, bits, multiplier):
        mixed = keys.view(np.uint64) * multiplier
        return ((mixed ^ (mixed >> np.uint64(29))) * multiplier >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted key, or -1."""
        found, open_ = np.full(len(wanted), -1, np.int64), np.arange(len(wanted))
        for bits, multiplier, places, held in self.tables:
            keys = wanted[open_]
            slots = self.slots(keys, bits, multiplier)
            hit = held[slots] == keys
            found[open_[hit]] = places[slots[hit]]
            open_ = open_[~hit]
        return found


def add_scores(batches, keys: np.ndarray, values: np.ndarray, learned: np.ndarray):
    """Sums over the frequent keys of each text, and each text's other keys with their counts."""
    task = TaskContext.get().partitionId() << 33
    names = ["row", "key", "n", "own"]

    def batch(row, key, n, own):
        return pa.RecordBatch.from_arrays([pa.array(row), pa.array(key), pa.array(n), own], names)

    own_fields = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
    positions = Positions(keys)
    # The last entry stands for keys that are not frequent.
    value, known = np.append(values, 0.0), np.append(learned > 0, False)
    for rows, found, owner, words in blocks(batches):
        place = positions.find(found)
        number = task + np.array([r[0] for r in rows], np.int64)
        gram, word = slice(None, len(found) - words), slice(len(found) - words, None)

        def total(which, amounts=None, kind=float):
            weights = None if amounts is None else amounts[place[which]]
            return pa.array(np.bincount(owner[which], weights=weights, minlength=len(rows)).astype(kind))

        sums = [pa.array([r[1] for r in rows], pa.int64()), total(word, kind=np.int64), total(word, known, np.int64),
                total(word, value), total(gram, value)]
        yield batch(number, NO_KEY + number, np.ones(len(rows), np.int64),
                    pa.StructArray.from_arrays(sums, fields=[pa.field(k, t) for k, t in own_fields.items()]))
        unique, at = np.unique(found[place < 0], return_inverse=True)
        pairs, n = np.unique(owner[place < 0] * len(unique) + at, return_counts=True)
        yield batch(number[pairs // max(len(unique), 1)], unique[pairs % max(len(unique), 1)], n.astype(np.int64),
                    pa.nulls(len(pairs), pa.struct(own_fields)))


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score all texts of `docs(doc_id, text)` with a model learned from those where `learn` holds.

    Returns one row per input row: `doc_id`; `n_tokens`, its words and one end; `n_known`, how many
    of them occur in the learned texts; `train_tokens`, the size of these; `base_score`, the log10
    probability of the words on their own, smoothed by half a count; and `score`, the log10
    probability of the text by the n-gram model. A null text counts as empty, which is one end
    token. If nothing can be learned from, all bytes are alike. Repeated rows are scored one by
    one. Other columns are only used by `learn`. Words are told apart by 63 bits of a hash.
    """
    prepare_texts(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    # Copies of a text are held back together, or their counts would betray each other.
    role = F.when(F.coalesce(learn, F.lit(False)), F.when(F.pmod(F.xxhash64(text), F.lit(HELD_BACK)) == 0, 2).otherwise(1)).otherwise(0)
    texts = docs.select(F.col("doc_id").cast("long"), role.alias("role"), text.cast("binary").alias("data"))
    counts = stored(texts.mapInArrow(count_keys, "key long, seen long, learned long, back long").groupBy("key").agg(
        *[F.sum(c).alias(c) for c in ("seen", "learned", "back")]))
    is_word = F.col("key") < 0
    totals = counts.agg(*[F.coalesce(F.sum(F.when(c, F.col("seen"))), F.lit(0)) for c in (is_word, ~is_word)],
                        F.coalesce(F.sum(F.when(is_word, F.col("learned"))), F.lit(0)), F.count_if(is_word & (F.col("learned") > 0))).first()
    all_words, all_grams, train_tokens, distinct = totals

    shares = with_shares(counts.where(~is_word))
    back = stored(shares.where("back > 0").select(F.col("q_bucket").alias("bucket"), "back", *[f"q{i}" for i in range(ORDER + 1)]))
    weights = learn_weights(back)
    grams = weighted(shares, "p", "p_bucket", weights).select("key", "seen", "learned", F.log10("total").alias("value"))
    words = counts.where(is_word).select("key", "seen", "learned", F.log10(
        (F.col("learned") + 0.5) / (train_tokens + 0.5 * (distinct + 1))).alias("value"))
    values = stored(grams.unionByName(words))

    least = F.when(is_word, all_words / FREQUENT).otherwise(all_grams / FREQUENT)
    frequent = values.where(F.col("seen") >= least).select("key", "value", "learned").toArrow()
    keys, amounts, learned = (frequent[c].to_numpy() for c in ("key", "value", "learned"))
    scored = texts.mapInArrow(partial(add_scores, keys=keys, values=amounts, learned=learned), """
        row long, key long, n long,
        own struct<doc_id: bigint, n_tokens: bigint, n_known: bigint, base_score: double, score: double>""")

    def added(own, condition, amount):
        return F.sum(F.coalesce(F.col(f"own.{own}"), F.when(condition, amount), F.lit(0))).alias(own)

    amount = F.col("n") * F.col("value")
    return scored.join(values.drop("seen"), "key", "left").groupBy("row").agg(
        F.max("own.doc_id").alias("doc_id"), F.sum("own.n_tokens").alias("n_tokens"),
        added("n_known", is_word & (F.col("learned") > 0), F.col("n")), F.lit(train_tokens).cast("long").alias("train_tokens"),
        added("base_score", is_word, amount), added("score", ~is_word, amount)).drop("row")
