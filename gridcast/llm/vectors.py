"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Cells are fitted on a bounded sample, and every vector belongs to the cell of its nearest
centre. It is also shown to every other cell that can hold a partner, by the triangle
inequality, so no link is lost at a border. Inside a cell, vectors are compared in blocks of
bounded size, so a cell that holds a large share of all rows is spread over many tasks. Vectors
without clusters are shown to most cells; comparing them takes time with the square of their
number.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.storage import stored
from gridcast.session import prepare_session

COSINE = 0.9
SAMPLE = 10_000
CELL_ROWS = 4000
MOST_CELLS = 512
BLOCK = 4096
# Vectors of a block compared at once, which bounds the memory for their links.
SLICE = 256


def spherical_kmeans(unit: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit-length centres of `cells` groups of unit vectors, by largest cosine."""
    centres = unit[np.linspace(0, len(unit) - 1, cells).astype(int)].copy()
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def unit_vectors(rows: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Positions of usable vectors and their unit-length values in double precision."""
    at, out = [], []
    for i, row in enumerate(rows):
        v = np.asarray([] if row is None else row, dtype=float)
        if len(v) and np.isfinite(v).all() and v.any():
            v = v / np.abs(v).max()
            at.append(i)
            out.append(v / np.linalg.norm(v))
    return np.array(at, dtype=int), np.array(out)


def local_roots(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For linked positions a and b, the smallest position each node can reach."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link all rows of `vectors(vec_id, embedding)` whose cosine is at least `cosine`.

    Returns one row per input row: `vec_id`, `n_links` (other vectors linked directly),
    `component_id` (the smallest vec_id reachable, itself included) and `kept` (it is its own
    component's representative). Null, empty and zero vectors and those with null or
    non-finite components link with nothing. A row with a null vec_id links with nothing.
    Repeated rows count once. Rows that repeat a vec_id with another vector share their result,
    the links of all its vectors. Vectors of different lengths are never linked. Other columns
    are ignored.

    Equal vectors are merged before anything is compared, so a group of copies costs as much as
    one vector. The centres come from at most `SAMPLE` rows; all different vectors are then compared.
    """
    prepare_session(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    known = vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & finite).distinct()
    merged = stored(known.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                    .withColumn("node", F.monotonically_increasing_id()))
    total = merged.groupBy(F.size("embedding").alias("width")).count().collect()
    found = None
    for width, rows in total:
        part = link_one_width(merged.where(F.size("embedding") == width), rows, cosine)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.select(F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found)
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = stored(known.join(merged, "embedding").select("vec_id", "node", "first", "copies"))
    ids = merged.select("node", "first")
    near = (found.select("node", "root").join(ids.withColumnRenamed("first", "a"), "node")
            .join(ids.select(F.col("node").alias("root"), F.col("first").alias("b")), "root").select("a", "b"))
    # An id with several vectors ties their groups together.
    tied = members.where("vec_id != first").select(F.col("vec_id").alias("a"), F.col("first").alias("b"))
    components = connected_components(near.unionByName(tied))
    linked = members.join(counts, "node", "left").groupBy("vec_id").agg(
        F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    named = linked.join(components, linked["vec_id"] == components["node"], "left").select(
        "vec_id", "n_links", "component")
    return vectors.select(F.col("vec_id").cast("long")).join(named, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def link_one_width(vectors: DataFrame, rows: int, cosine: float) -> DataFrame:
    """Partial results for different vectors of one length: `node`, the `links` found in one block
    (each counts as many as the other vector has copies), and a linked `root`."""
    hashed = F.pmod(F.xxhash64("node"), F.lit(1_000_000))
    sample = vectors.where(hashed <= int(2e6 * SAMPLE / max(rows, 1))).select("embedding").limit(SAMPLE).toPandas()
    unit = unit_vectors(sample["embedding"])[1]
    cells = int(min(MOST_CELLS, max(1, rows // CELL_ROWS), max(1, len(unit) // 8)))
    centres = spherical_kmeans(unit, cells) if len(unit) else np.zeros((1, 1))
    apart = np.linalg.norm(centres[:, None] - centres, axis=2)
    # Linked vectors are at most this far apart, with some room for rounding.
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6

    def place(frames):
        for frame in frames:
            at, unit = unit_vectors(frame["embedding"])
            if not len(at):
                continue
            near = unit @ centres.T
            home = near.argmax(axis=1)
            # A partner in another cell is no nearer to this home's centre than to its own, so
            # this vector is nearer by at most the reach times the distance of the centres.
            shown = near[np.arange(len(at)), home][:, None] - near <= reach * apart[home] + 1e-9
            # Of two cells, the first one compares their vectors.
            shown &= np.arange(len(centres)) <= home[:, None]
            yield pd.DataFrame({"home": home, "cells": [np.flatnonzero(s) for s in shown],
                                "node": frame["node"].to_numpy()[at],
                                "copies": frame["copies"].to_numpy()[at], "unit": [u.tobytes() for u in unit]})

    placed = stored(vectors.mapInPandas(place, "home int, cells array<int>, node long, copies long, unit binary"))
    shown = placed.select("home", F.explode("cells").alias("cell"), "node", "copies", "unit")
    sizes = shown.groupBy("cell").agg(
        F.ceil(F.sum((F.col("home") == F.col("cell")).cast("int")) / BLOCK).cast("int").alias("homes"),
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("shows")).where("homes > 0")
    sizes = F.broadcast(sizes)  # at most MOST_CELLS rows

    def block(n):
        return F.pmod(F.xxhash64("node"), F.col(n)).cast("int")

    def all_blocks(n):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    own = placed.withColumn("cell", F.col("home")).join(sizes, "cell").select(
        "cell", block("homes").alias("row"), all_blocks("shows").alias("col"), F.lit(True).alias("own"),
        "home", "node", "copies", "unit")
    others = shown.join(sizes, "cell").select(
        "cell", all_blocks("homes").alias("row"), block("shows").alias("col"), F.lit(False).alias("own"),
        "home", "node", "copies", "unit")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        own = frame["own"].to_numpy()
        left, right = frame[own], frame[~own]
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
        ids, first, position = np.unique(frame["node"].to_numpy(), return_index=True, return_inverse=True)
        copies = frame["copies"].to_numpy()[first]
        x, y = position[own], position[~own]
        # Vectors of this cell meet in both orders, those of other cells only here.
        guest = right["home"].to_numpy() != right["cell"].to_numpy()
        u, v = (np.frombuffer(b"".join(side["unit"]), float).reshape(len(side), -1) for side in (left, right))
        counts, ends = np.zeros(len(ids), np.int64), []
        for start in range(0, len(x), SLICE):
            a, b = np.nonzero(u[start:start + SLICE] @ v.T >= cosine)
            a += start
            other = x[a] != y[b]
            a, b = a[other], b[other]
            if len(a):
                np.add.at(counts, x[a], copies[y[b]])
                np.add.at(counts, y[b[guest[b]]], copies[x[a[guest[b]]]])
                root = local_roots(x[a], y[b], len(ids))
                moved = np.flatnonzero(root != np.arange(len(ids)))
                ends.append((moved, root[moved]))
        if not ends:
            return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
        a, b = map(np.concatenate, zip(*ends))
        root = local_roots(a, b, len(ids))
        linked = np.union1d(a, b)
        return pd.DataFrame({"node": ids[linked], "links": counts[linked], "root": ids[root[linked]]})

    return own.unionByName(others).groupBy("cell", "row", "col").applyInPandas(
        compare, "node long, links long, root long")
