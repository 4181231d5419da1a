"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest

from ledgerview.plans import jobs
from ledgerview.plans import reference_sql as S
from tests.compare import duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_active_customers_by_day_within_bound(spark, folder):
    root = data_dir(folder)
    got = {r["activity_date"]: r["active_customers"] for r in jobs.active_customers_by_day_approx(spark, root).collect()}
    _, exact = duckdb_rows(S.ACTIVE_CUSTOMERS_BY_DAY_EXACT_SQL, root)
    assert len(got) == len(exact) == 190
    for day, n in exact:
        est = got[day]
        if n < 34:
            assert abs(est - n) <= 1, (day, n, est)
        else:
            assert abs(est - n) <= 0.03 * n, (day, n, est)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_balance_percentiles_within_rank_bound(spark, folder):
    root = data_dir(folder)
    profile = jobs.state(spark, root).profile_base.select("customer_segment", "current_balance").collect()
    by_segment: dict[str, list[float]] = {}
    for r in profile:
        by_segment.setdefault(r["customer_segment"], [])
        if r["current_balance"] is not None:
            by_segment[r["customer_segment"]].append(r["current_balance"])
    out = jobs.balance_percentiles_by_segment(spark, root).collect()
    assert {r["customer_segment"] for r in out} == set(by_segment)
    for r in out:
        values = sorted(by_segment[r["customer_segment"]])
        m = len(values)
        assert r["customers_with_balance"] == m
        for pct, col in [(10, "p10"), (50, "p50"), (90, "p90")]:
            if m == 0:
                assert r[col] is None
                continue
            target = math.ceil(pct / 100 * m)
            slack = max(1, 0.01 * m)
            positions = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert positions, (r, col)
            assert min(abs(p - target) for p in positions) <= slack, (r["customer_segment"], col, target, positions)


def _allowed_groups(n: int, p: int, slack: float) -> set[int]:
    q, r = divmod(n, 5)
    h = r * (q + 1)

    def group(pos):
        return (pos - 1) // (q + 1) + 1 if pos <= h else r + (pos - 1 - h) // max(q, 1) + 1

    e = max(1, int(slack * n))
    return {group(x) for x in range(max(1, p - e), min(n, p + e) + 1)}


def test_approximate_rfm_within_position_bound(spark):
    from ledgerview.operators.scoring import rfm_scores, rfm_scores_approx

    root = data_dir("sf0.1")
    base = jobs.state(spark, root).profile_base
    exact_rows = base.select("customer_id", "is_active_customer", "days_since_last_activity",
                             "total_transactions", "total_transaction_value").collect()
    n = len(exact_rows)
    approx = {r["customer_id"]: r for r in rfm_scores_approx(base, sample_rows=10_000).collect()}
    assert len(approx) == n

    def nf(v):
        return (v is not None, v if v is not None else 0)

    orders = {
        "recency_score": lambda r: (r[1], nf(-r[2] if r[1] else None), r[0]),
        "frequency_score": lambda r: (nf(r[3]), r[0]),
        "monetary_score": lambda r: (nf(r[4]), r[0]),
    }
    exact = {r["customer_id"]: r for r in rfm_scores(base).collect()}
    differing = 0
    for name, order in orders.items():
        ranked = sorted(exact_rows, key=order)
        for p, row in enumerate(ranked, start=1):
            got = approx[row["customer_id"]][name]
            assert got in _allowed_groups(n, p, 0.015), (name, row["customer_id"], p, got)
            differing += got != exact[row["customer_id"]][name]
    for r in approx.values():
        assert r["rfm_total_score"] == r["recency_score"] + r["frequency_score"] + r["monetary_score"]
    assert differing < 0.05 * 3 * n
