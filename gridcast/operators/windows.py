"""Bounded-look-back windows split into time blocks.

A window partitioned only by series would put a whole series in one task, so a
single long or hot series would bound the job. Row windows whose frames reach a
fixed number of rows back (or ahead) are instead partitioned by series and a
time block of `block` slots; each block also receives copies of the last
`before` rows of the previous block and the first `after` rows of the next one
(its halo). Windows then run per (series, block), and only each block's own rows
are kept. On a gap-free grid this gives exactly the frames an unsplit window
would, with partitions bounded by `block + before + after` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_COLUMN = "_block"
OWN_BLOCK_COLUMN = "_own_block"


def default_block(before: int, after: int) -> int:
    """Block size: at least eight times the halo, so copies add at most a quarter."""
    return max(2016, 8 * max(before, after, 1))


def with_blocks(df: DataFrame, slot: str, before: int, after: int = 0,
                block: int | None = None) -> DataFrame:
    """Assign each row to its block and copy halo rows into the neighbouring blocks."""
    block = block or default_block(before, after)
    if before > block or after > block:
        raise ValueError("halo must not exceed the block size")
    own = F.floor(F.col(slot) / block).cast("long")
    offset = F.col(slot) - own * block
    targets = F.array(own,
                      F.when(offset >= block - before, own + 1),
                      F.when(offset < after, own - 1))
    return (df.withColumn(OWN_BLOCK_COLUMN, own)
            .withColumn(BLOCK_COLUMN, F.explode(F.array_compact(targets))))


def block_window(keys: list[str], slot: str) -> Window:
    return Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(slot)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop halo copies, leaving one row per input row."""
    return (df.filter(F.col(BLOCK_COLUMN) == F.col(OWN_BLOCK_COLUMN))
            .drop(BLOCK_COLUMN, OWN_BLOCK_COLUMN))


def windowed(df: DataFrame, keys: list[str], slot: str, columns: dict[str, "callable"],
             before: int, after: int = 0, block: int | None = None) -> DataFrame:
    """Add `columns` (name -> f(window) -> Column) computed over blocked windows."""
    w = block_window(keys, slot)
    blocked = with_blocks(df, slot, before, after, block)
    return own_rows(blocked.select("*", *[fn(w).alias(name) for name, fn in columns.items()]))


def full_frame_stat(agg: Column, value: Column, n: int, w: Window, lo: int, hi: int) -> Column:
    """`agg` over rows lo..hi of `w`, null unless all n rows exist and are non-null."""
    frame = w.rowsBetween(lo, hi)
    return F.when(F.count(value).over(frame) == n, agg.over(frame))


def frame_parts(n: int, most: int = 4) -> list[int]:
    """Factors of `n`, at most `most` each where `n` allows it."""
    parts = []
    while n > 1:
        part = next((k for k in range(most, 1, -1) if n % k == 0), None) or next(k for k in range(most + 1, n + 1) if n % k == 0)
        parts.append(part)
        n //= part
    return parts


def with_trailing_stats(df: DataFrame, w: Window, value: str, stats: dict[int, dict[str, str]],
                        last: int = 1) -> DataFrame:
    """Add statistics of `value` over the n rows of `w` that end `last` rows before the current one.

    `stats` maps each n to {column name: "mean", "std", "min" or "max"}. A statistic is null unless
    all n rows exist and hold a value. A frame is put together from shorter ones that lie side by
    side, so a row costs about as many steps as the factors of n add up to, and not n. Each step
    joins few parts and only what longer frames still need, since the JVM does not compile the
    long methods that many parts make, and interprets them many times slower.
    """
    given, size = df.columns, 1
    frame = dict.fromkeys(("mean", "min", "max"), F.col(value).cast("double"))
    for n in sorted(stats):
        if n % size:
            raise ValueError("each length must be a multiple of the one before")
        wanted = {stat for m, names in stats.items() if m >= n for stat in names.values()}
        for k in frame_parts(n // size, 8 if wanted == {"mean"} else 4):
            shift = last if size == 1 else 0
            kinds = ["mean", *[s for s in ("std", "min", "max") if s in wanted]]
            # Single rows have no spread, and are their own mean, minimum and maximum.
            read = ["mean"] if size == 1 else kinds
            df = df.select("*", *[F.lag(frame[s], shift + i * size).over(w).alias(f"_{s}_part_{i}") for i in range(k) for s in read])
            parts = {s: [F.col(f"_{s if s in read else 'mean'}_part_{i}") for i in range(k)] for s in kinds}
            # Differences from one part's mean keep the statistics of a constant series exact.
            means = parts["mean"]
            df = df.withColumn("_mean", means[0] + sum((m - means[0] for m in means[1:]), F.lit(0.0)) / k)
            off = [m - F.col("_mean") for m in means]
            squares = sum((d * d for d in off[1:]), off[0] * off[0]) * size
            full = F.col("_mean").isNotNull()
            # "std" holds the sum of squared differences from the mean until the end.
            made = {"mean": F.col("_mean"), "std": squares if size == 1 else sum(parts.get("std", []), squares),
                    "min": F.when(full, F.least(*parts.get("min", means))), "max": F.when(full, F.greatest(*parts.get("max", means)))}
            old = [] if size == 1 or size in stats else [f"_{s}_{size}" for s in kinds]
            size *= k
            df = df.select(*[c for c in df.columns if "_part_" not in c and c not in ("_mean", *old)],
                           *[made[s].alias(f"_{s}_{size}") for s in kinds])
            frame = {s: F.col(f"_{s}_{size}") for s in kinds}
    made = {name: F.sqrt(F.col(f"_std_{n}") / (n - 1)) if stat == "std" else F.col(f"_{stat}_{n}")
            for n, names in stats.items() for name, stat in names.items()}
    return df.select(*given, *[c.alias(name) for name, c in made.items()])
