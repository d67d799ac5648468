"""Approximate reports within their stated bounds of the exact ones."""

import os

from pyspark.sql import functions as F

from linkfunnel import jobs
from linkfunnel.plans import approx, reports


def test_cell_estimates(spark, data_root):
    facts = jobs._facts(spark, os.path.join(data_root, "sf0.01"))
    exact = {
        (r.institution_name, r.data_provider): (r.users, r.credentials)
        for r in reports.cell_metrics(facts).collect()
    }
    halves = approx.merge_cell_sketches(
        approx.cell_sketches(facts.where(F.col("created_date") < "2024-08-15")).unionByName(
            approx.cell_sketches(facts.where(~(F.col("created_date") < "2024-08-15")))
        )
    )
    for est in (approx.approx_cell_users(facts), approx.estimate_cells(halves)):
        rows = est.collect()
        assert len(rows) == len(exact)
        for r in rows:
            users, creds = exact[(r.institution_name, r.data_provider)]
            for e, x in ((r.users_estimate, users), (r.credentials_estimate, creds)):
                assert e == x if x < 100 else abs(e - x) <= 0.05 * x


def test_period_summary_estimate(spark, data_root):
    facts = jobs._facts(spark, os.path.join(data_root, "sf0.1"))
    exact = reports.period_summary(facts).collect()[0]
    est = approx.approx_period_summary(facts).collect()[0]
    assert est.successful_connections == exact.successful_connections
    for c in ("connections", "users", "successful_connection_users"):
        assert abs(est[c] - exact[c]) <= 0.02 * exact[c]


def test_quantiles_positions(spark, data_root):
    facts = jobs._facts(spark, os.path.join(data_root, "sf0.01"))
    by_provider = {}
    for r in facts.where(F.col("hrs_diff").isNotNull()).select("data_provider", "hrs_diff").collect():
        by_provider.setdefault(r.data_provider, []).append(r.hrs_diff)
    for r in approx.approx_hours_to_disconnect_quantiles(facts).collect():
        values = sorted(by_provider[r.data_provider])
        n = len(values)
        assert r.drops == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            target = -(-q * n // 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
