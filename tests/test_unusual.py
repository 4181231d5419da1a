"""Scores of unusual transactions, on amounts made up for the tests."""

from __future__ import annotations

import math
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from ledgerview.operators.unusual import PRIOR_WEIGHT, unusual_transactions

# Account 1 moves small amounts, account 2 large ones; each has one transaction of 50,000.
ROWS = ([(i, 1, 1, 100.0 + i) for i in range(30)] + [(100 + i, 2, 2, 40_000.0 + 900 * i) for i in range(30)]
        + [(500, 1, 1, 50_000.0), (501, 2, 2, 50_000.0), (502, None, None, 50_000.0), (503, 1, 1, None), (504, 3, 1, -5.0)])


@pytest.fixture(scope="module")
def scores(spark):
    txns = spark.createDataFrame(ROWS, "transaction_id long, product_id long, customer_id long, transaction_amount double")
    txns = txns.withColumns({
        "transaction_ts": F.lit(None).cast("timestamp"), "transaction_abs_amount": F.abs("transaction_amount"),
        "transaction_direction": F.when(F.col("transaction_amount") >= 0, "Credit").otherwise("Debit")})
    return {r.transaction_id: r for r in unusual_transactions(txns).collect()}


def test_the_same_amount_is_unusual_for_one_account_only(scores):
    assert len(scores) == len(ROWS)
    assert max((r for r in scores.values() if r.unusual_score is not None), key=lambda r: r.unusual_score).transaction_id == 500
    assert scores[500].unusual_score > 2 > 1 > scores[501].unusual_score
    assert scores[503].unusual_score is None and scores[504].unusual_score == 0


def test_scores_equal_their_definition(scores):
    sizes = {i: (account, math.log1p(v)) for i, account, _, v in ROWS if v is not None and v >= 0}
    bank = [x for _, x in sizes.values()]
    centre, spread = fmean(bank), pvariance(bank)
    for i, (account, x) in sizes.items():
        others = [y - centre for j, (a, y) in sizes.items() if a == account and a is not None and j != i]
        n = len(others) + PRIOR_WEIGHT
        mean = sum(others) / n
        deviation = math.sqrt((sum(y * y for y in others) + PRIOR_WEIGHT * spread) / n - mean * mean)
        assert scores[i].account_score == pytest.approx((x - centre - mean) / deviation)
