"""Approximate zone quantiles: each value is an observed load whose rank lies within
(q +/- 0.01) * n of the zone's values, and n is exact."""

import os

import duckdb

from gridcast.plans import queries
from gridcast.plans.duckdb_sql import PROCESSED_SERIES

TABLES = ["feeders", "demand_readings", "weather_payloads", "holiday_feed", "issued_forecasts"]


def test_ranks_within_bound(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = queries.approx_load_quantiles(spark, folder).collect()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute(f"""CREATE TABLE v AS SELECT f.zone, p.nd_mw AS x FROM ({PROCESSED_SERIES}) p
                    JOIN feeders f USING (feeder_id) WHERE p.nd_mw IS NOT NULL""")
    assert got
    for r in got:
        n, below, at_or_below = con.execute(
            "SELECT count(*), count_if(x < ?), count_if(x <= ?) FROM v WHERE zone = ?",
            [r.value, r.value, r.zone]).fetchall()[0]
        assert r.n == n
        assert at_or_below > below, "the value must be an observed load"
        lo, hi = (r.q - 0.01) * n, (r.q + 0.01) * n
        assert below <= hi and at_or_below >= lo, (r.zone, r.q, below, at_or_below, n)
