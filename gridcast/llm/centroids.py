"""Exact k-means over whole-number vectors that skips most distance computations.

Every vector keeps a lower bound for its distance to all centroids but its own. When centroids
move, the bound would have to shrink by the longest move. Geometry gives a smaller amount: all
vectors of a cluster lie in a sphere around its old centroid, and a centroid that moves sideways
or away gets nearer to that sphere by less than its full move. A vector whose own centroid is
nearer than the bound stays where it is; all others are compared with every centroid.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored
from gridcast.session import prepare_session

SCALE = 256
# Larger components could overflow the squared distance.
LARGEST = 1 << 27
# Below this, sums of squares are exact in double precision, which is faster.
EXACT_DOUBLE = 1 << 22
ROWS = 4096


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = float if largest < EXACT_DOUBLE else np.int64
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for i, c in enumerate(centroids.astype(kind)):
        apart = vectors.astype(kind, copy=False) - c
        out[:, i] = np.einsum("ij,ij->i", apart, apart)
    return out


def bound_losses(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, by how much any other centroid can have come nearer to its vectors.

    Seen from the middle of a centroid's move, points at an angle t from the direction of the move
    lie on or outside the hyperbola whose asymptotes have that angle, so the centroid comes nearer
    to them by at most cos(t) times the move. The smallest angle of a sphere is that of its centre
    less the angle that its radius fills.
    """
    move = (new - old).astype(float)
    length = np.sqrt((move ** 2).sum(axis=1))
    to = old[:, None].astype(float) - (old + new)[None] / 2
    far = np.sqrt((to ** 2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((to * move[None]).sum(axis=2) / (far * length), -1, 1))
        least = angle - np.arcsin(np.clip(radius[:, None] / far, 0, 1))
    share = np.where(far > radius[:, None], np.cos(np.clip(least, 0, np.pi / 2)), 1.0)
    loss = np.where(length > 0, share * length, 0.0)
    np.fill_diagonal(loss, 0.0)
    return loss.max(axis=1)


def assign(batches, centroids: np.ndarray, losses: np.ndarray):
    """Assign vectors to their nearest centroid; ties go to the smaller number."""
    for batch in batches:
        if not len(batch):
            continue
        vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).astype(np.int64)
        cluster = batch["cluster"].to_numpy().copy()
        others = batch["others"].to_numpy() - losses[cluster]
        apart = (vectors - centroids[cluster])
        distance = np.einsum("ij,ij->i", apart, apart)
        # A little room for rounding; a doubtful vector is only compared once more.
        scan = np.flatnonzero(np.sqrt(distance) * (1 + 1e-9) + 1e-6 >= others)
        if len(scan):
            found = squared_distances(vectors[scan], centroids)
            cluster[scan] = found.argmin(axis=1)
            distance[scan] = found.min(axis=1)
            found[np.arange(len(scan)), cluster[scan]] = np.iinfo(np.int64).max
            others[scan] = np.sqrt(found.min(axis=1))
        scanned = np.zeros(len(batch), bool)
        scanned[scan] = True
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], batch["vector"], pa.array(cluster), pa.array(others), pa.array(distance), pa.array(scanned)],
            ["vec_id", "vector", "cluster", "others", "distance", "scanned"])


STATE = "vec_id long, vector array<int>, cluster int, others double, distance long, scanned boolean"


def whole_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Rows whose vector has `width` finite components, as whole numbers."""
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = (F.size("embedding") == width) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long"), value.cast("array<int>").alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Cluster `vectors(vec_id, embedding)`; returns the assigned vectors and the final centroids.

    Components are multiplied by 256 and rounded down. Vectors of another length than `width`, and
    those with null, non-finite or very large components (from 524,288 on), are left out. The first centroids
    are the vectors with the smallest SHA-256 of `seed:vec_id`; with fewer vectors than `clusters`
    there are fewer centroids. Each round assigns every vector and moves each centroid to the mean
    of its vectors, rounded down; a centroid without vectors stays. The returned table holds `vec_id`,
    `vector`, `cluster`, `distance` (squared) and `scanned`, whether the last assignment compared
    the vector with all centroids. A round gathers one row per cluster and writes the vectors anew.
    """
    prepare_session(vectors.sparkSession)
    start = whole_vectors(vectors, width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = start.orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r[0] for r in first], np.int64).reshape(len(first), width)
    state = start.select("*", F.lit(0).alias("cluster"), F.lit(float("-inf")).alias("others"))
    if not len(centroids):
        return state.select("vec_id", "vector", "cluster", F.lit(0).cast("long").alias("distance"), F.lit(True).alias("scanned")), centroids
    losses = np.zeros(len(centroids))
    for _ in range(rounds):
        state = stored(state.mapInArrow(partial(assign, centroids=centroids, losses=losses), STATE))
        sums = state.groupBy("cluster").agg(F.count(F.lit(1)), F.max("distance"), *[F.sum(F.get("vector", F.lit(i))) for i in range(width)]).collect()
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for cluster, n, farthest, *total in sums:
            moved[cluster] = [t // n for t in total]
            radius[cluster] = np.sqrt(farthest) * (1 + 1e-9)
        losses = bound_losses(centroids, moved, radius) * (1 + 1e-9)
        centroids = moved
    state = stored(state.mapInArrow(partial(assign, centroids=centroids, losses=losses), STATE))
    return state.drop("others"), centroids


def cluster_report(vectors: DataFrame) -> DataFrame:
    """Per vector: its cluster, its squared distance, the sum of these over the cluster and over
    all vectors, and a digest of the cluster's centroid."""
    found, centroids = cluster_vectors(vectors)
    sums = {c: int(s) for c, s in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(i, sums.get(i, 0), sum(sums.values()), d) for i, d in enumerate(digests)]
    names = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(names), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
