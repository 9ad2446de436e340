"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

from strata.jobs import messages as M
from tests.compare import assert_same_rows, rows_of_sql

SILVER_HOURS = """
SELECT CAST(epoch_ms(timestamp) AS DATE) AS date, CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS hour,
       count(DISTINCT vin) AS exact
FROM vehicle_messages WHERE vin IS NOT NULL GROUP BY ALL
"""


def test_distinct_within_five_percent(spark, mid_dir):
    exact = {(r[0], r[1]): r[2] for r in rows_of_sql(mid_dir, SILVER_HOURS)}
    got = {(r.date, r.hour): r.approx_vins for r in M.approx_distinct_vehicles_per_hour(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_within_rank_error(spark, mid_dir):
    vals: dict = {}
    for h, v in rows_of_sql(
        mid_dir,
        "SELECT CAST(hour(epoch_ms(timestamp)) AS INTEGER), velocity FROM vehicle_messages "
        "WHERE vin IS NOT NULL AND velocity IS NOT NULL",
    ):
        vals.setdefault(h, []).append(v)
    rows = M.approx_velocity_quantiles_per_hour(spark, mid_dir).collect()
    assert {r.hour for r in rows} == set(vals)
    for r in rows:
        xs = vals[r.hour]
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in xs)
            at_or_below = sum(x <= v for x in xs)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_vins(spark, mid_dir):
    assert_same_rows(M.approx_heavy_vins(spark, mid_dir), mid_dir, M.APPROX_HEAVY_VINS_SQL)
    assert "XK2FL7TX9RZZZ0007" in {r.vin for r in M.approx_heavy_vins(spark, mid_dir).collect()}
