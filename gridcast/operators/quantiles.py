"""Exact order statistics per group without holding a group in one task.

`percentile` collects every value of a group into one buffer, which fails for a
group that holds a large share of the rows. Here the values are read twice. A
bounded sketch (`percentile_approx` on a fixed grid of fractions) first brackets
each wanted rank; the brackets are a small table, written before they are used.
The second pass counts the values below each bracket and the distinct values
inside it. The inside is then cut into bins of equal width, the bins' counts show
which of them holds the rank, and only the values of that bin are ranked. The
brackets are ten times as wide as the sketch's error bound, so the result is exact.

Positions are 0-based fractional ranks `r` among the group's sorted non-null
values; the result interpolates linearly between ranks floor(r) and ceil(r).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import cut_lineage

SKETCH_GRID = 1000
SKETCH_ACCURACY = 10000
BINS = 1024
# Most brackets (groups times positions, under 100 bytes each) that are broadcast.
BROADCAST_BRACKETS = 100_000


def at_fraction(p: float) -> Callable[[Column], Column]:
    """Position of the p-quantile with linear interpolation: p*(n-1)."""
    return lambda n: F.lit(float(p)) * (n - 1)


def _brackets(data: DataFrame, keys: list[str], positions: dict[str, Callable[[Column], Column]],
              grid: int, accuracy: int) -> DataFrame:
    """Per group and position: the ranks to interpolate between and values around them."""
    fractions = [i / grid for i in range(grid + 1)]
    stats = data.groupBy(*keys).agg(
        F.count("_v").alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", fractions, accuracy).alias("_sketch"))
    n = F.col("n")
    targets = []
    for name, pos_fn in positions.items():
        pos = F.least(F.greatest(pos_fn(n), F.lit(0.0)), (n - 1).cast("double"))
        lo_rank = F.floor(pos)
        hi_rank = F.ceil(pos)
        lo_i = (F.floor((lo_rank + 1) * grid / n) - 2).cast("int")
        hi_i = (F.ceil((hi_rank + 1) * grid / n) + 2).cast("int")
        lo = F.when(lo_i <= 0, F.col("_min")).otherwise(F.element_at("_sketch", lo_i + 1))
        hi = F.when(hi_i >= grid, F.col("_max")).otherwise(F.element_at("_sketch", hi_i + 1))
        targets.append(F.struct(F.lit(name).alias("_name"), pos.alias("_pos"),
                                lo_rank.cast("long").alias("_r0"), hi_rank.cast("long").alias("_r1"),
                                lo.alias("_lo"), hi.alias("_hi")))
    return stats.select(*keys, "n", F.inline(F.array(*targets)))


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    positions: dict[str, Callable[[Column], Column]],
                    grid: int = SKETCH_GRID, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """One row per group: keys, `n` (non-null count) and one column per position name."""
    v = F.col("_v")
    data = df.select(*keys, F.col(value).alias("_v")).filter(v.isNotNull())
    t = cut_lineage(_brackets(data, keys, positions, grid, accuracy))
    if t.count() <= BROADCAST_BRACKETS:
        t = F.broadcast(t)
    gk = keys + ["_name"]

    # Distinct values of each bracket with their counts; all values below it count as null.
    width = F.col("_hi") - F.col("_lo")
    bin_of = (F.when(v < F.col("_lo"), -1).when(width > 0, F.floor((v - F.col("_lo")) / width * BINS))
              .otherwise(0).cast("int"))
    counted = cut_lineage(
        data.join(t.select(*gk, "_lo", "_hi"), keys).filter(v <= F.col("_hi"))
        .groupBy(*gk, bin_of.alias("_bin"), F.when(v >= F.col("_lo"), v).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c")))

    def holds(rank):
        return (F.col(rank) >= F.col("_first")) & (F.col(rank) <= F.col("_last"))

    def with_ranks(rows, within, order, before):
        """First and last rank of each row, from running counts in `order`."""
        w = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        last = before + F.sum("_c").over(w) - 1
        return rows.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_c") + 1)

    bins = with_ranks(counted.groupBy(*gk, "_bin").agg(F.sum("_c").alias("_c")), gk, "_bin", F.lit(0))
    wanted = bins.join(t, gk).filter(holds("_r0") | holds("_r1")).select(
        *gk, "_bin", F.col("_first").alias("_before"), "n", "_pos", "_r0", "_r1")
    ranked = with_ranks(counted.join(wanted, gk + ["_bin"]), gk + ["_bin"], "_v", F.col("_before"))
    picked = ranked.groupBy(*gk, "n", "_pos", "_r0").agg(
        F.max(F.when(holds("_r0"), v)).alias("_v0"), F.max(F.when(holds("_r1"), v)).alias("_v1"))
    q = F.col("_v0") + (F.col("_pos") - F.col("_r0")) * (F.col("_v1") - F.col("_v0"))
    return picked.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("_name") == name, q)).alias(name)
                                            for name in positions])
