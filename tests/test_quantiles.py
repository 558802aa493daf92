"""Exact interpolated quantiles per group, including a hot group, ties and tiny groups."""

import numpy as np

from gridcast.operators.quantiles import at_fraction, exact_quantiles


def test_matches_numpy_linear_interpolation(spark):
    rng = np.random.default_rng(7)
    rows = []
    hot = np.round(rng.normal(1000, 50, 30000), 0)          # one group with most rows, many ties
    rows += [(1, float(v)) for v in hot]
    rows += [(2, float(v)) for v in rng.exponential(10, 500)]
    rows += [(3, 5.0)]                                        # a single value
    rows += [(4, 1.0), (4, 3.0)]                              # two values
    rows += [(5, None), (5, 2.0), (5, 2.0), (5, 2.0)]         # nulls ignored, all equal
    df = spark.createDataFrame(rows, "g long, v double")
    fr = {"q10": 0.1, "q50": 0.5, "q90": 0.9, "q99": 0.99}
    got = exact_quantiles(df, ["g"], "v", {k: at_fraction(p) for k, p in fr.items()}).collect()
    by_g = {}
    for g, v in rows:
        if v is not None:
            by_g.setdefault(g, []).append(v)
    assert len(got) == 5
    for r in got:
        vals = np.array(by_g[r.g])
        assert r.n == len(vals)
        for k, p in fr.items():
            assert np.isclose(r[k], np.quantile(vals, p), rtol=0, atol=1e-9), (r.g, k)
