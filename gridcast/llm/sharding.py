"""Sharding on a consistent-hash ring with virtual nodes and bounded loads, in SQL functions.

Every shard owns several points of a ring, and every row is hashed to a segment of it. Walking
clockwise, the rows met so far wait in line; at each point the shard there takes from the front
of the line until it is full, and the rest continues to the next point. After two laps everybody
is placed. Only the number of rows in each segment matters for this walk, so it runs over a
table of fixed size; the rows themselves are then placed by their rank on the ring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import prepare_session

SEGMENTS = 4096
VIRTUAL_NODES = 40

# `room` holds each shard's capacity; `points` the ring's points in order with the number of
# rows that have arrived there. A run is a range of ring ranks that one shard takes.
TAKEN = "least(s.free[p.shard], p.arrived - s.front)"
WALK = f"""
aggregate(
  concat(points, transform(points, p -> named_struct('segment', p.segment, 'shard', p.shard, 'arrived', total))),
  named_struct('front', 0L, 'free', room,
               'runs', cast(array() as array<struct<first: bigint, last: bigint, shard: int, slot: bigint>>)),
  (s, p) -> named_struct(
    'front', s.front + {TAKEN},
    'free', transform(s.free, (f, i) -> if(i = p.shard, f - {TAKEN}, f)),
    'runs', if({TAKEN} > 0,
               concat(s.runs, array(named_struct('first', s.front, 'last', s.front + {TAKEN} - 1, 'shard', p.shard,
                                                 'slot', room[p.shard] - s.free[p.shard]))),
               s.runs))).runs
"""


def walk_ring(counts: DataFrame, shards: int, slack: float, virtual_nodes: int, segments: int) -> DataFrame:
    """From `counts(segment, rows)`, the ranges of ring ranks each shard takes, and the shard's
    slot for the first rank of each range. All tables here have a fixed size."""
    shard = (F.col("id") % shards).cast("int")
    points = counts.sparkSession.range(shards * virtual_nodes).select(
        F.pmod(F.xxhash64(F.lit("point"), shard, F.floor(F.col("id") / shards)), F.lit(segments)).alias("segment"),
        F.lit(0).cast("long").alias("rows"), shard.alias("shard"))
    met = counts.withColumn("shard", F.lit(None).cast("int")).unionByName(points).withColumn(
        "arrived", F.sum("rows").over(Window.orderBy("segment")))
    at = F.when(F.col("shard").isNotNull(), F.struct("segment", "shard", "arrived"))
    share = (f"cast(ceil(total * {1 + slack} / {shards}) as bigint)" if slack
             else f"total div {shards} + if(i < total % {shards}, 1, 0)")
    return (met.agg(F.max("arrived").alias("total"), F.array_sort(F.collect_list(at)).alias("points"))
            .withColumn("room", F.expr(f"transform(sequence(0, {shards - 1}), i -> {share})"))
            .select(F.expr(f"inline({WALK})")))


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES,
                  segments: int = SEGMENTS) -> DataFrame:
    """Give every row of `docs(doc_id, text)` a shard from 0 to `shards - 1`.

    No shard holds more than `(1 + slack)` times the equal share; with no slack the counts
    differ by one at most. Returns `doc_id`, `size` (UTF-8 bytes of the text and 8 more, null
    counts as empty), `text_crc32`, `shard` and `slot`, which runs from 0 without gaps in each
    shard. A null doc_id is hashed like any value, and repeated rows are placed one by one.
    Other columns are ignored.

    The rows are shuffled once, without their texts, by ring segment.
    """
    prepare_session(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    hashed = F.xxhash64("doc_id", text)
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), hashed.alias("point"),
        F.pmod(hashed, F.lit(segments)).alias("segment"))
    counts = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"))
    runs = walk_ring(counts, shards, slack, virtual_nodes, segments)

    # Pair each segment with the ranges that overlap it: in order of rank, a segment meets the
    # range before it, and a range the segment before it.
    ranked = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("segment", F.coalesce(F.sum("rows").over(ranked), F.lit(0)).alias("start"))
    both = starts.select(F.col("start").alias("at"), F.struct("segment", "start").alias("own"),
                         F.lit(None).cast("struct<first:bigint,last:bigint,shard:int,slot:bigint>").alias("run")).unionByName(
        runs.select(F.col("first").alias("at"), F.lit(None).cast("struct<segment:bigint,start:bigint>").alias("own"),
                    F.struct("first", "last", "shard", "slot").alias("run")))
    before = Window.orderBy("at", F.col("run").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    pairs = both.select(F.last("own", ignorenulls=True).over(before).alias("own"),
                        F.last("run", ignorenulls=True).over(before).alias("run")).select(
        "own.segment", "own.start", "run.first", "run.last", "run.shard", F.col("run.slot").alias("base"))

    inside = Window.partitionBy("segment").orderBy("point", "doc_id", "text_crc32")
    placed = rows.withColumn("rank", F.row_number().over(inside) - 1).join(F.broadcast(pairs), "segment")
    rank = F.col("start") + F.col("rank")
    return placed.where(rank.between(F.col("first"), F.col("last"))).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + rank - F.col("first")).alias("slot"))
