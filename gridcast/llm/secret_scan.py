"""Secret scanning with SQL functions only.

Known forms (assignments, access keys, long hexadecimal strings) are found by pattern. Other
secrets are found by their randomness: over every candidate string a window slides, and the
Shannon entropy of the characters in it is kept up to date from the counts of the character
that enters and the one that leaves. Words, numbers, web addresses, file paths and other known
harmless forms are suppressed by an allow-list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.session import prepare_session

SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint>"
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
# Matches are maximal runs, so asking for the least length here finds the same ones.
HEX = r"[0-9a-f]{24,}"

WINDOW = 20
# Character classes of candidates: pattern, alphabet, least entropy in bits for a window.
CLASSES = (
    (r"[A-Za-z0-9+/_-]{20,}", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 3.8),
    (r"[0-9A-F]{20,}", "0123456789ABCDEF", 3.0),
)
# Harmless candidates: no digit (words, paths, rules), no letter (numbers), UUIDs, alphabets.
ALLOWED = (r"^[^0-9]*$", r"^[^A-Za-z]*$",
           r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
           r"(?i)abcdefghijklm|0123456789")
# Parts of addresses, paths and names: words, numbers, short words on their own, separators.
READABLE = (r"[A-Z][a-z]{2,}|[a-z]{3,}|(?<![A-Za-z0-9])(?:[A-Za-z]{1,2}|[A-Z]{3,})(?![A-Za-z0-9])"
            r"|(?<![0-9])[0-9]{1,4}(?![0-9a-z])|[+/_-]")
# A candidate is harmless if no more than this share of it is unreadable.
UNREADABLE = 0.2


def is_readable(candidate: Column) -> Column:
    """Whether a string reads like an address, a path or a name: nearly all of it is words,
    short numbers and separators. Random strings hold few long runs of lower-case letters."""
    return F.length(F.regexp_replace(candidate, READABLE, "")) <= F.length(candidate) * UNREADABLE


def pattern_spans(text: Column, pattern: str, rank: int, kind: str, keep) -> Column:
    """Spans of all leftmost matches that `keep`, as code points. A match starts after all text
    between the matches before it, and after those matches."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    placed = F.aggregate(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit")),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
        lambda s, m: F.struct(
            (s["at"] + F.length(m["gap"]) + F.coalesce(F.length(m["hit"]), F.lit(0))).alias("at"),
            F.when(m["hit"].isNotNull() & keep(m["hit"]), F.concat(s["spans"], F.array(F.struct(
                (s["at"] + F.length(m["gap"])).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                (s["at"] + F.length(m["gap"]) + F.length(m["hit"])).alias("end")).cast(SPAN)))
                   ).otherwise(s["spans"]).alias("spans")))["spans"]
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(f"array<{SPAN}>"))


def window_entropy(string: Column, alphabet: str, window: int) -> Column:
    """The highest Shannon entropy, in bits, of any `window` neighbouring characters.

    With n characters of which c are equal, entropy is log2(n) minus the mean of c*log2(c)
    over the alphabet, so a step only changes the terms of two characters. The string is taken
    apart once. The counts lie side by side in a few integers, so that a step changes two fields
    and its cost depends neither on the string's length nor on the alphabet's."""
    width = window.bit_length()
    fields = 63 // width

    def term(c):
        return F.when(c > 1, c * F.log2(c)).otherwise(F.lit(0.0))

    def count(packed, letter):
        at = F.greatest(letter, F.lit(1)) - 1
        return F.call_function("shiftright", F.element_at(packed, F.floor(at / fields).cast("int") + 1),
                               (at % fields * width).cast("int")).bitwiseAND(F.lit((1 << width) - 1).cast("long"))

    def changed(letter, k, by):
        at = letter - 1
        return F.when((letter > 0) & (F.floor(at / fields) == k), F.call_function(
            "shiftleft", F.lit(by).cast("long"), (at % fields * width).cast("int"))).otherwise(F.lit(0).cast("long"))

    def step(s, moved):
        enters, leaves = moved["enters"], moved["leaves"]
        less = F.when(leaves > 0, count(s["counts"], leaves)).otherwise(0)
        without = s["sum"] - term(less) + term(less - 1)
        more = count(s["counts"], enters) - F.when(leaves == enters, 1).otherwise(0)
        total = without - term(more) + term(more + 1)
        counts = F.transform(s["counts"], lambda c, k: c + changed(enters, k, 1) - changed(leaves, k, 1))
        full = s["length"] + 1 >= window
        best = F.when(full, F.greatest(s["best"], F.log2(F.lit(float(window))) - total / window)).otherwise(s["best"])
        return F.struct(counts.alias("counts"), total.alias("sum"), best.alias("best"), (s["length"] + 1).alias("length"))

    letters = F.transform(F.split(string, ""), lambda c: F.when(c != "", F.instr(F.lit(alphabet), c)).otherwise(0))
    letters = F.slice(letters, F.lit(1), F.length(string))
    moves = F.filter(F.arrays_zip(letters.alias("enters"), F.concat(F.array_repeat(F.lit(0), window), letters).alias("leaves")),
                     lambda m: m["enters"].isNotNull())
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), -(-len(alphabet) // fields)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(0.0).alias("best"), F.lit(0).alias("length"))
    return F.aggregate(moves, start, step)["best"]


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add `secrets` to `docs(text, ...)`: an array of (start, rank, kind, end), sorted by start.

    Offsets count code points of the whole text, ends are exclusive. Kinds: `assign`, `access`
    and `hex` by pattern, `entropy` for random strings that touch none of those. A null or
    empty text has none. An existing column `secrets` is replaced. `allowed` lists patterns of
    candidates that are harmless, beside those that read like an address, a path or a name; a random
    part that is less than a fifth of such a string goes unnoticed. Rows don't depend on each other
    and nothing is shuffled.
    """
    prepare_session(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    base = F.concat(
        pattern_spans(text, ASSIGN, 1, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
        pattern_spans(text, ACCESS, 2, "access", lambda m: F.length(m) >= 20),
        pattern_spans(text, HEX, 3, "hex", lambda m: F.lit(True)))

    def random(alphabet, least):
        def keep(m):
            harmless = is_readable(m)
            for pattern in allowed:
                harmless = harmless | m.rlike(pattern)
            return F.when(harmless, False).otherwise(window_entropy(m, alphabet, WINDOW) >= least)
        return keep

    added = F.concat(*[pattern_spans(text, pattern, 4, "entropy", random(alphabet, least))
                       for pattern, alphabet, least in CLASSES])
    # The input travels as one column, so that its names can't clash with those used here.
    spans = docs.select(F.struct("*").alias("docs"), base.alias("base"), F.array_distinct(added).alias("added"))
    found = spans.select("docs", F.array_sort(F.concat("base", F.filter(
        "added", lambda a: ~F.exists("base", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))))).alias("secrets"))
    return found.select(*[F.col(f"docs.`{c}`") for c in docs.columns if c.lower() != "secrets"], "secrets")


def spans_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, secrets: Column, mark: str = "[REDACTED]") -> Column:
    """Replace each secret by `mark`; secrets that overlap are replaced together."""
    done = F.aggregate(
        secrets, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(x["start"] < s["at"], s["out"]).otherwise(F.concat(
                s["out"], F.substr(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")),
                F.lit(mark))).alias("out")))
    made = F.concat(done["out"], F.substr(text, (done["at"] + 1).cast("int")))
    return F.when(F.size(secrets) > 0, made).otherwise(text)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of secrets of each known form and where all secrets are."""
    found = find_secrets(docs.select("doc_id", "text")).drop("text")
    known = F.filter("secrets", lambda s: s["rank"] < 4)

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), count("entropy"),
                        F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))
