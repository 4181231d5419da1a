"""Stages and balances followed day by day, on a few rows written by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerview.config import RunConfig
from ledgerview.operators.activity import lifecycle_history
from ledgerview.operators.balance_history import average_daily_balances
from ledgerview.operators.history_analysis import landing_run_summary

CFG = RunConfig(report_date=dt.date(2025, 7, 1))


def test_lifecycle_changes_when_a_customer_lapses_and_returns(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    txns = spark.createDataFrame([(1, "2024-01-01", 5.0), (1, "2024-01-01", 6.0), (3, "2024-01-01", 5.0), (None, "2024-01-01", 5.0)],
                                 "customer_id long, d string, v double").withColumn("transaction_date", F.to_date("d"))
    contacts = spark.createDataFrame([(1, "2024-06-01"), (1, "2025-07-02")], "customer_id long, d string").withColumn(
        "interaction_date", F.to_date("d"))
    rows = lifecycle_history(customers, txns, contacts, CFG).orderBy("valid_from").collect()
    assert [(r.customer_id, r.lifecycle_stage, str(r.valid_from), str(r.valid_to)) for r in rows] == [
        (1, "Active", "2024-01-01", "2024-04-01"), (1, "At Risk", "2024-04-01", "2024-06-01"),
        (1, "Active", "2024-06-01", "2024-08-31"), (1, "At Risk", "2024-08-31", "2024-11-29"),
        (1, "Hibernate", "2024-11-29", "2025-06-02"), (1, "Churned", "2025-06-02", "None")]


def test_balances_count_for_as_many_days_as_they_hold(spark):
    txns = spark.createDataFrame(
        [(1, 7, "2025-05-11 08:00:00", 900.0), (2, 7, "2025-05-11 09:00:00", 100.0), (3, 7, "2025-05-21 09:00:00", 400.0),
         (4, 7, "2025-05-25 09:00:00", None), (5, None, "2025-05-25 09:00:00", 1.0), (6, 8, "2025-07-01 09:00:00", 1.0)],
        "transaction_id long, product_id long, t string, closing_balance double").withColumn("transaction_ts", F.to_timestamp("t"))
    rows = average_daily_balances(txns.withColumn("transaction_date", F.to_date("t")), dt.date(2025, 6, 30)).orderBy("month").collect()
    assert [(r.product_id, r.month.month, r.days_counted, round(r.average_balance, 6), r.lowest_balance) for r in rows] == [
        (7, 5, 21, round((10 * 100 + 11 * 400) / 21, 6), 100.0), (7, 6, 30, 400.0, 400.0)]


def test_a_value_that_changes_and_returns_counts_as_changed_twice(spark):
    history = spark.createDataFrame(
        [(1, "a", 1), (2, None, 1), (1, "b", 2), (1, "b", 2), (2, None, 2), (1, "a", 3), (3, "a", 3)],
        "id long, value string, day int").select("id", "value", F.expr("make_timestamp(2025, 1, day, 0, 0, 0)").alias("_ingested_at"))
    rows = landing_run_summary(history, "made_up", "id").orderBy("ingested_at").collect()
    assert [tuple(r)[2:] for r in rows] == [(2, 2, 0, 0), (3, 0, 1, 1), (2, 1, 1, 0)]
