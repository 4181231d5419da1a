"""The value forecast beats the last quarter's value and never looks ahead."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerview.operators.forecast import customer_value_forecast
from ledgerview.plans import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_forecast_is_better_than_the_last_quarter_and_ignores_later_rows(spark, folder):
    rows = jobs.customer_value_forecast(spark, data_dir(folder))
    assert rows.where("predicted_value IS NULL OR predicted_value < 0").count() == 0
    ours, naive = rows.agg(F.sum(F.abs(F.col("predicted_value") - F.col("actual_value"))),
                           F.sum(F.abs(F.col("previous_value") - F.col("actual_value")))).first()
    assert ours <= naive
    s = jobs.state(spark, data_dir(folder))
    earlier = s.non_future_transactions.where(F.col("transaction_date") < F.lit(jobs.FORECAST_FROM))
    blind = customer_value_forecast(s.current_customers, earlier, jobs.FORECAST_FROM).select(
        "customer_id", F.col("predicted_value").alias("blind"))
    both = rows.join(blind, "customer_id")
    assert both.count() == s.current_customers.count()
    assert both.where(F.abs(F.col("blind") - F.col("predicted_value")) > 0.001).count() == 0
