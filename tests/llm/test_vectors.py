import numpy as np

from gridcast.llm import vectors
from gridcast.llm.components import connected_components


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 100)
    monkeypatch.setattr(vectors, "BLOCK", 32)
    r = np.random.default_rng(3)
    base = r.normal(size=(300, 16))
    near = base[r.integers(0, 20, 200)] + r.normal(size=(200, 16)) * 0.15
    values = np.concatenate([base, near, np.zeros((1, 16))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(900, None), (901, [float("nan")] * 16), (902, [1.0, None]), (903, []), (None, values[0].tolist())]
    found = {x.vec_id: x for x in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert len(found) == len(rows)
    unit = values[:-1].astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert [found[i].n_links for i in range(500)] == linked.sum(axis=1).tolist()
    group = np.arange(500)
    for _ in range(50):
        group = np.minimum(group, np.where(linked, group, 999).min(axis=1))
    assert [found[i].component_id for i in range(500)] == group.tolist()
    for odd in (500, 900, 901, 902, 903):
        assert tuple(found[odd]) == (odd, 0, odd, True)
    assert tuple(found[None]) == (None, 0, None, True)


def test_no_link_is_lost_between_cells(spark, monkeypatch):
    """Vectors that vary in few of their directions lie far across the borders of cells."""
    monkeypatch.setattr(vectors, "CELL_ROWS", 200)
    monkeypatch.setattr(vectors, "BLOCK", 300)
    r = np.random.default_rng(4)
    values = r.normal(size=(2000, 5)) @ r.normal(size=(5, 256))
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    found = dict(vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
                 .select("vec_id", "n_links").collect())
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    assert [found[i] for i in range(2000)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_a_large_group_of_copies_is_not_compared_pairwise(spark):
    """100,000 copies of one vector beside one near and one far vector, and an id with two vectors."""
    copies = spark.range(10, 100_010).selectExpr("id as vec_id", "array(1d, 0d, 0d) as embedding")
    rows = [(3, [1.0, 0.1, 0.0]), (4, [0.0, 1.0, 0.0]), (4, [0.0, 0.0, 1.0]), (5, [0.0, 0.1, 1.0]), (5, [0.0, 0.1, 1.0])]
    found = vectors.link_vectors(copies.unionByName(spark.createDataFrame(rows, copies.schema)))
    got = {tuple(r) for r in found.where("vec_id < 12").collect()}
    assert got == {(3, 100_000, 3, True), (4, 1, 4, True), (5, 1, 4, False), (10, 100_000, 3, False), (11, 100_000, 3, False)}
    assert found.where("n_links = 100000 and component_id = 3").count() == 100_001


def test_empty_table(spark):
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_a_long_path(spark):
    path = spark.range(1, 40).selectExpr("(id * 7) % 40 as a", "(id * 7 + 7) % 40 as b")
    assert {tuple(r) for r in connected_components(path).collect()} == {(i, 0) for i in range(40)}
