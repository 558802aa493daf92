"""Chat formatting with typed content parts, in SQL functions only.

A turn's content is a list of parts: text, image, audio or document. Text is escaped so that
no control string of the template can appear in it; every other part becomes a placeholder,
and its reference and the tokens it will expand to are recorded in placeholder order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import prepare_session

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
OTHER = "<|attachment|>"
# Tokens that one unit expands to: an image tile, a second of sound, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}
PARTS = "array<struct<type:string,text:string,uri:string,units:bigint>>"


def escape(text: Column) -> Column:
    """Make control strings harmless: `\\` becomes `\\\\`, then `<|` becomes `<\\|`."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo `escape` exactly."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def text_parts(text: Column) -> Column:
    """A content list of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("uri"),
                            F.lit(None).alias("units"))).cast(PARTS)


def is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def joint(before: Column, part: Column) -> Column:
    """What joins two neighbouring text parts, so that they read as their whole text escaped at
    once: `<` and `|` from two parts would make a control string."""
    return F.when(is_text(before) & F.endswith(before["text"], F.lit("<")) & F.startswith(part["text"], F.lit("|")),
                  "\\").otherwise("")


def by_type(kind: Column, values: dict, other) -> Column:
    out = F.lit(other)
    for name, value in values.items():
        out = F.when(kind == name, F.lit(value)).otherwise(out)
    return out


def format_chats(turns: DataFrame, unit_tokens: dict[str, int] | None = None) -> DataFrame:
    """One training text per conversation of `turns(conv_id, turn, role, parts)`.

    Returns `conv_id`, `n_turns`, `segments` (the text in order, each with its role in the loss:
    only what the assistant says), `attachments` (type, uri and expanded tokens, one for each
    placeholder in order) and `expanded_tokens` (their sum). Turns are ordered by turn, then
    role, then content; repeated rows stay. A null role or text counts as empty, a null turn
    comes first, and null conv_ids form one conversation. Other columns are ignored.

    A conversation is one text, so its turns meet in one task after one shuffle by conv_id.
    """
    prepare_session(turns.sparkSession)
    costs = UNIT_TOKENS | (unit_tokens or {})
    shown = F.filter("parts", lambda p: ~is_text(p) | (F.coalesce(p["text"], F.lit("")) != ""))
    body = F.array_join(F.transform(shown, lambda p, i: F.when(is_text(p), F.concat(
        joint(F.get(shown, i - 1), p), escape(p["text"]))).otherwise(by_type(p["type"], PLACEHOLDERS, OTHER))), "")
    media = F.transform(F.filter("parts", lambda p: ~is_text(p)), lambda p: F.struct(
        p["type"].alias("type"), p["uri"].alias("uri"),
        (F.coalesce(p["units"], F.lit(1)) * by_type(p["type"], costs, 1)).alias("tokens")))
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(body, F.lit("")).alias("body"), F.coalesce(media, F.array()).alias("media"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    numbered = said.withColumn("number", F.row_number().over(order)).withColumn("pieces", F.array(
        F.struct(F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
        F.struct(F.col("body").alias("text"), (F.col("role") == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))))
    return (numbered.groupBy("conv_id")
            .agg(F.count(F.lit(1)).alias("n_turns"),
                 F.array_sort(F.collect_list(F.struct("number", "pieces", "media"))).alias("all"))
            .select("conv_id", "n_turns", F.flatten("all.pieces").alias("segments"),
                    F.flatten("all.media").alias("attachments"))
            .withColumn("expanded_tokens", F.aggregate(
                "attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"])))


def formatted_text(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """What the loss is taken on, unescaped and joined."""
    under = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(under, lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """Read role and text of every turn back from a formatted text."""
    blocks = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.struct(
        unescape(F.substring_index(F.substr(b, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substr(b, F.instr(b, TEXT) + len(TEXT))).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format `turns(conv_id, turn, role, text)` and digest what is read back from the result:
    all turns, and the text under the loss mask."""
    made = format_chats(turns.withColumn("parts", text_parts(F.col("text"))))
    read = made.select("conv_id", "segments", formatted_text(F.col("segments")).alias("formatted")).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
