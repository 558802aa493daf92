"""Clustering with distance bounds against plain k-means in whole numbers."""

import hashlib
import random

import numpy as np

from gridcast.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int"


def plain(rows, clusters, rounds):
    found = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(np.int64) for i, v in rows}
    first = sorted(found, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centre = np.array([found[i] for i in first])
    ids, data = list(found), np.array(list(found.values()))
    for step in range(rounds + 1):
        apart = ((data[:, None] - centre) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if step < rounds:
            for c in range(len(centre)):
                if (nearest == c).any():
                    centre[c] = data[nearest == c].sum(axis=0) // (nearest == c).sum()
    return {i: (int(c), int(d)) for i, c, d in zip(ids, nearest, apart.min(axis=1))}, centre


def test_clusters_equal_plain_rounds_and_skip_scans(spark):
    r = np.random.default_rng(3)
    hubs = r.normal(size=(9, 8))
    rows = [(i, (hubs[i % 9] + r.normal(size=8) * 0.15).tolist()) for i in range(3000)]
    rows += [(10_000 + i, rows[0][1]) for i in range(500)]
    odd = [(20_000, None), (20_001, [1.0] * 7), (20_002, [float("nan")] + [0.0] * 7), (20_003, [float("inf")] + [0.0] * 7),
           (20_004, [None] + [0.0] * 7), (20_005, [3e38] * 8), (20_006, [])]
    df = spark.createDataFrame([(*row, "x", 1) for row in rows + odd], SCHEMA).repartition(4)
    found, centre = centroids.cluster_vectors(df, clusters=12, rounds=5, width=8)
    found = found.collect()
    expected, plain_centre = plain(rows, 12, 5)
    assert {x["vec_id"]: (x["cluster"], x["distance"]) for x in found} == expected and len(found) == len(rows)
    assert (centre == plain_centre).all()
    assert sum(x["scanned"] for x in found) < len(found) / 2


def test_bound_losses_hold_and_beat_the_full_move():
    r = np.random.default_rng(5)
    shorter = 0
    for _ in range(200):
        old = r.normal(size=(5, 3)) * 100
        new = old + r.normal(size=(5, 3)) * 20
        radius = r.uniform(1, 60, 5)
        loss = centroids.bound_losses(old, new, radius)
        away = r.normal(size=(5, 400, 3))
        points = old[:, None] + away / np.linalg.norm(away, axis=2, keepdims=True) * radius[:, None, None]
        nearer = (np.linalg.norm(points[:, :, None] - old, axis=3) - np.linalg.norm(points[:, :, None] - new, axis=3)).max(axis=1)
        np.fill_diagonal(nearer, 0)
        assert (nearer.max(axis=1) <= loss + 1e-9).all()
        shorter += (loss < 0.9 * np.linalg.norm(new - old, axis=1).max()).sum()
    assert shorter > 100


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(7, [0.5] * 64, "", 1), (7, [0.5] * 64, "", 1), (None, [-0.25] * 64, "", 1)], SCHEMA)
    found = centroids.cluster_report(df).collect()
    assert len(found) == 3 and {x["inertia"] for x in found} == {0}
    assert found[0]["centroid_sha256"] in {hashlib.sha256(",".join([str(v)] * 64).encode()).hexdigest() for v in (128, -64)}
    assert centroids.cluster_report(df.limit(0)).count() == 0
