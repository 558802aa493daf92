"""Language identification by sparse logistic regression on character n-grams.

The model is a multinomial logistic regression on TF-IDF weighted, hashed character 1- to
3-grams. It is fitted by follow-the-regularised-leader (FTRL-proximal) with L1 and L2
penalties, so most weights are exactly zero. All labelled texts are dealt into groups, each group
is fitted by a task of its own, and the model has the mean of their weights. Its probabilities are
then calibrated with one temperature on all labelled texts left out of the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import prepare_texts, slices
from gridcast.llm.storage import stored

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
SLICE = 1_000_000
# Every group is shown so many texts of each language, or all it has; a language with fewer texts
# has none to hold back from the fit.
LEAST_TEXTS = 30
# Weights are summed as whole multiples of 1 / WEIGHT_UNIT, which gives the same sum in any order.
WEIGHT_UNIT = 1 << 30
# Scores are counted in steps of 1 / SCORE_STEPS.
SCORE_STEPS = 10_000
TEMPERATURES = np.geomspace(0.05, 5, 60)
# Lengths in characters at which the usual scores of learned languages are measured, and the
# share of their texts that may score below what counts as sure.
LENGTHS = (4, 16, 64, 256, 1024)
DOUBTFUL = 0.01


@dataclass(frozen=True)
class LanguageSettings:
    """`fit_rows` is how many texts a task fits weights on; all labelled texts are fitted."""

    features: int = 1 << 14
    fit_rows: int = 3000
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    least_scores: dict[int, float]


def ngram_counts(text: str, features: int) -> np.ndarray:
    """Counts of hashed character 1-, 2- and 3-grams of the whole lower-cased text."""
    total = np.zeros(features)
    for part in slices(text.lower(), SLICE, overlap=2):
        codes = np.frombuffer(part.encode("utf-32-le"), np.uint32).astype(np.uint64)
        mixed = codes * np.uint64(0x9E3779B97F4A7C15)
        grams = [mixed]
        for width in (2, 3):
            if len(codes) >= width:
                mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                mixed = mixed + codes[width - 1:] * np.uint64(0x94D049BB133111EB)
                grams.append(mixed)
        for gram in grams:
            slots = ((gram ^ (gram >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(40)
            total += np.bincount((slots % np.uint64(features)).astype(np.int64), minlength=features)
    return total


def weigh(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-zero features of a document and their unit-length TF-IDF values."""
    slots = np.flatnonzero(counts)
    values = (1 + np.log(counts[slots])) * idf[slots]
    return slots, values / max(np.linalg.norm(values), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows, classes: int, s: LanguageSettings) -> np.ndarray:
    """FTRL-proximal over (slots, values, class) rows; returns weights per feature and class."""
    z = np.zeros((s.features, classes))
    n = np.zeros((s.features, classes))

    def weights(slots):
        zs = z[slots]
        w = -(zs - np.sign(zs) * s.l1) / ((s.beta + np.sqrt(n[slots])) / s.alpha + s.l2)
        return np.where(np.abs(zs) <= s.l1, 0.0, w)

    for _ in range(s.epochs):
        for slots, values, label in rows:
            w = weights(slots)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            step = (np.sqrt(n[slots] + gradient ** 2) - np.sqrt(n[slots])) / s.alpha
            z[slots] += gradient - step * w
            n[slots] += gradient ** 2
    return weights(np.arange(s.features))


def document_frequencies(texts: DataFrame, features: int) -> tuple[np.ndarray, int]:
    """In how many of all `texts` each feature occurs, and how many texts there are. Each task
    sends one row per feature it saw, whatever the number of its documents."""
    def count(frames):
        seen, rows = np.zeros(features), 0
        for frame in frames:
            for text in frame["text"]:
                seen += ngram_counts(text, features) > 0
                rows += 1
        slots = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": np.r_[-1, slots], "n": np.r_[rows, seen[slots]].astype("int64")})

    found = (texts.select("text").mapInPandas(count, "slot long, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    df = np.zeros(features)
    inside = found[found.slot >= 0]
    df[inside.slot.to_numpy()] = inside.n
    return df, int(found[found.slot < 0].n.sum())


def with_roles(labelled: DataFrame, fit_rows: int) -> tuple[DataFrame, list[str], int]:
    """Add to every row of `labelled(text, lang, hash)` whether its text is to `fit` the weights and
    to `judge` them, and in how many groups it takes part. Also returns the languages and the number
    of groups. Every third text is held back from the fit."""
    texts = dict(labelled.groupBy("lang").agg(F.count_distinct("hash")).collect())
    groups = -(-2 * sum(texts.values()) // (3 * fit_rows))
    known = [(lang, n < LEAST_TEXTS, min(groups, -(-groups * LEAST_TEXTS // n))) for lang, n in texts.items()]
    rare = labelled.sparkSession.createDataFrame(known, "lang string, rare boolean, times int")
    held = F.pmod("hash", F.lit(3)) == 2
    return (labelled.join(F.broadcast(rare), "lang").select("text", "lang", "hash", "times", (F.col("rare") | ~held).alias("fit"),
                                                            (F.col("rare") | held).alias("judge")), sorted(texts), groups)


def mean_weights(texts: DataFrame, languages: list[str], groups: int, idf: np.ndarray, s: LanguageSettings) -> np.ndarray:
    """Fit each group of `texts(text, lang, hash, times)` by itself and average the weights."""
    def without_copies(frames):
        seen = set()
        for frame in frames:
            new = [key not in seen and not seen.add(key) for key in zip(frame["lang"], frame["hash"])]
            yield frame[new]

    def fit_group(frame):
        # Copies from other tasks meet here.
        frame = frame.drop_duplicates(["lang", "hash"]).sort_values(["hash", "lang"])
        rows = [(*weigh(ngram_counts(text, s.features), idf), languages.index(lang)) for text, lang in zip(frame["text"], frame["lang"])]
        weights = fit_ftrl(rows, len(languages), s)
        slots, labels = np.nonzero(weights)
        units = np.rint(weights[slots, labels] * WEIGHT_UNIT).astype("int64")
        return pd.DataFrame({"slot": np.r_[-1, slots], "label": np.r_[0, labels], "units": np.r_[1, units]})

    found = (texts.mapInPandas(without_copies, texts.schema)
             .select("text", "lang", "hash", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("nth"))
             .groupBy(F.pmod(F.shiftright("hash", 8) + F.col("nth"), F.lit(groups)).alias("group")).applyInPandas(fit_group, "slot int, label int, units long")
             .groupBy("slot", "label").agg(F.sum("units").alias("units")).toPandas())
    inside, fitted = found[found.slot >= 0], found[found.slot < 0].units.sum()
    weights = np.zeros((s.features, len(languages)))
    weights[inside.slot, inside.label] = inside.units / (WEIGHT_UNIT * fitted)
    return weights


def judged(texts: DataFrame, languages: list[str], weights: np.ndarray, idf: np.ndarray) -> DataFrame:
    """The scores of all languages for each different text of `texts(text, lang, hash)`, whole
    (length 0) and cut to each of `LENGTHS`."""
    def score(frames):
        for frame in frames:
            made = []
            for text, lang, hash_ in zip(frame["text"], frame["lang"], frame["hash"]):
                for n in (0, *LENGTHS):
                    if not n or len(text) >= n and LETTER.search(text[:n]):
                        slots, values = weigh(ngram_counts(text[:n or None], len(idf)), idf)
                        made.append((languages.index(lang), hash_, n, values @ weights[slots]))
            yield pd.DataFrame(made, columns=["label", "hash", "length", "scores"])

    return stored(texts.select("text", "lang", "hash").mapInPandas(score, "label int, hash long, length int, scores array<double>")
                  .dropDuplicates(["label", "hash", "length"]))


def fit_temperature(scores: DataFrame) -> float:
    """The temperature with the lowest log loss on whole texts; each language counts the same."""
    def losses(frames):
        for frame in frames:
            for label, each in frame.groupby("label"):
                values = np.stack(each["scores"])
                loss = [-np.log(softmax(values / t)[:, label] + 1e-12).sum() for t in TEMPERATURES]
                yield pd.DataFrame({"label": label, "at": range(len(loss)), "loss": loss, "n": len(each)})

    found = (scores.where("length = 0").mapInPandas(losses, "label int, at int, loss double, n long")
             .groupBy("label", "at").agg((F.sum("loss") / F.sum("n")).alias("loss")).toPandas())
    return float(TEMPERATURES[found.groupby("at")["loss"].mean().idxmin()])


def usual_scores(scores: DataFrame, temperature: float) -> dict[int, float]:
    """For each length, the score that all but a few of the texts cut to it reach; each language
    counts the same."""
    def steps(frames):
        for frame in frames:
            if len(frame):
                best = softmax(np.stack(frame["scores"]) / temperature).max(axis=1)
                yield frame[["label", "length"]].assign(step=np.floor(best * SCORE_STEPS).astype(int))

    found = (scores.where("length > 0").mapInPandas(steps, "label int, length int, step int")
             .groupBy("length", "label", "step").count().toPandas().sort_values(["length", "step", "label"]))
    share = found["count"] / found.groupby(["length", "label"])["count"].transform("sum")
    below = share.groupby(found["length"]).cumsum() / share.groupby(found["length"]).transform("sum")
    return {int(n): step / SCORE_STEPS for n, step in found[below > DOUBTFUL].groupby("length")["step"].first().items()}


def train_language_model(labelled: DataFrame, settings: LanguageSettings | None = None) -> LanguageModel | None:
    """Fit on `labelled(text, lang)`. Rows without text, letters or language teach nothing.

    All different texts are used: two thirds fit the weights, the others set the temperature and the
    scores that count as sure. Copies count once, and a rare language is shown to every group, so
    neither copies nor a frequent language displace others. Returns None if no document is labelled.
    """
    s = settings or LanguageSettings()
    prepare_texts(labelled.sparkSession)
    labelled = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    df, total = document_frequencies(labelled, s.features)
    if not total:
        return None
    idf = np.log((1 + total) / (1 + df)) + 1
    texts, languages, groups = with_roles(labelled, s.fit_rows)
    weights = mean_weights(texts.where("fit").drop("fit", "judge"), languages, groups, idf, s)
    scores = judged(texts.where("judge"), languages, weights, idf)
    temperature = fit_temperature(scores)
    return LanguageModel(languages, idf, weights, temperature, usual_scores(scores, temperature))


def is_sure(model: LanguageModel | None, text: Column, score: Column) -> Column:
    """Whether `score` is usual for a text of this length in a learned language.

    Texts in other languages mostly score lower, the more surely the longer they are. Texts
    shorter than every measured length pass, and so does every text if one language is learned.
    """
    least = F.lit(0.0)
    for length, usual in sorted(model.least_scores.items()) if model else []:
        least = F.when(F.length(text) >= length, usual).otherwise(least)
    return score >= least


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add `lang_pred` and `score` (its calibrated probability) to `docs(text, ...)`.

    A null text, a text without a letter, or any text without a model gets `und` and score 0.
    Existing columns of these two names are replaced. Only the text is looked at.
    """
    prepare_texts(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            if model is None or text is None or not LETTER.search(text):
                out.append((UNDETERMINED, 0.0))
                continue
            slots, values = weigh(ngram_counts(text, len(model.idf)), model.idf)
            p = softmax(values @ model.weights[slots] / model.temperature)
            out.append((model.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    # The input travels as one column, so that its names can't clash with the one made here.
    found = docs.select(F.struct("*").alias("docs"), predict("text").alias("found"))
    others = [F.col(f"docs.`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return found.select(*others, "found.lang_pred", "found.score")
