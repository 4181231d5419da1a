"""Forecast of the value that each customer will move over the next 90 days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 90
YEAR = 4
# Shares of the last period against the year's mean, and factors for growth or decline.
BLENDS = [(share / 10, factor / 10) for share in range(11) for factor in range(8, 12)]


def values_by_period(txns: DataFrame, cutoff: dt.date, periods: int) -> DataFrame:
    """``customer_id, value_0, value_1, ...``: the value of the 90 days from ``cutoff`` on, of the 90
    days before it, and so on. Sums combine before the shuffle, however busy a customer is."""
    period = F.ceil(F.datediff(F.lit(cutoff), "transaction_date") / PERIOD_DAYS)
    return txns.where(F.col("customer_id").isNotNull() & period.between(0, periods)).groupBy("customer_id").agg(*[
        F.coalesce(F.sum(F.when(period == k, F.col("transaction_abs_amount"))), F.lit(0.0)).alias(f"value_{k}") for k in range(periods + 1)])


def blended(first: int, share: float, factor: float) -> Column:
    """A forecast of the period before ``first`` from that one and the year that it ends."""
    year = sum((F.col(f"value_{first + k}") for k in range(YEAR)), F.lit(0.0)) / YEAR
    return (F.col(f"value_{first}") * share + year * (1 - share)) * factor


def customer_value_forecast(customers: DataFrame, txns: DataFrame, cutoff: dt.date) -> DataFrame:
    """``customer_id, previous_value, actual_value, predicted_value`` for every customer: the value
    of the 90 days before ``cutoff``, of the 90 days from it on, and the forecast of the latter.

    A forecast lies between the last period and the mean of the last year. Where, is chosen by the
    least total error over the period before ``cutoff``, so nothing from then on has any influence.
    """
    values = values_by_period(txns, cutoff, YEAR + 1)
    known = customers.select("customer_id").join(values, "customer_id", "left").fillna(0.0)
    errors = known.agg(*[F.sum(F.abs(blended(2, *blend) - F.col("value_1"))) for blend in BLENDS]).first()
    best = min(range(len(BLENDS)), key=lambda i: errors[i] or 0.0)
    return known.select("customer_id", F.col("value_1").alias("previous_value"), F.col("value_0").alias("actual_value"),
                        blended(1, *BLENDS[best]).alias("predicted_value"))
