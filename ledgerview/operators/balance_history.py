"""Balances and values over time, per customer and per account.

A window over all transactions of one account would put a settlement account's whole history
into a single task. Here transactions are first reduced to one row per month, or dealt by
day, and only such short series are followed in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.operators.rollups import transaction_order


def customer_value_history(txns: DataFrame, last_month: dt.date) -> DataFrame:
    """``customer_id, month, total_value, inflow, outflow, closing_balance`` for each month from
    a customer's first transaction to ``last_month``.

    A month without transactions has sums of 0 and keeps the balance before it. The balance is
    that of the customer's latest transaction on any account.
    """
    amount, direction = F.col("transaction_abs_amount"), F.col("transaction_direction")

    def total(values):
        return F.coalesce(F.sum(values), F.lit(0.0))

    months = txns.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", F.trunc("transaction_date", "month").alias("first")).agg(
        total(amount).alias("total_value"),
        total(F.when(direction == "Credit", F.col("transaction_amount"))).alias("inflow"),
        total(F.when(direction == "Debit", amount)).alias("outflow"),
        F.max_by("closing_balance", transaction_order()).alias("closing_balance"))
    # Each row also stands for the months up to the customer's next one.
    following = F.lead("first").over(Window.partitionBy("customer_id").orderBy("first"))
    until = F.coalesce(F.add_months(following, -1), F.lit(last_month))
    every = months.withColumn("_until", until).where(F.col("first") <= F.col("_until")).withColumn(
        "month", F.explode(F.expr("sequence(first, _until, interval 1 month)")))
    own = F.col("month") == F.col("first")
    return every.select("customer_id", "month", *[F.when(own, F.col(c)).otherwise(0.0).alias(c) for c in ("total_value", "inflow", "outflow")],
                        "closing_balance")


def account_balance_breaks(txns: DataFrame) -> DataFrame:
    """Transactions whose closing balance isn't the balance before plus their amount, with the
    ``difference``, rounded to cents.

    An account's transactions follow by time, then id. Its first one is never a break, nor is
    one that lacks an amount or either balance.
    """
    rows = txns.where(F.col("product_id").isNotNull()).select(
        "transaction_id", "product_id", "transaction_ts", "transaction_amount", "closing_balance",
        F.to_date("transaction_ts").alias("_day"), F.lit(True).alias("_own"))
    # Days are followed one by one, so each begins with the balance that the last one left.
    closings = rows.groupBy("product_id", "_day").agg(F.max_by("closing_balance", transaction_order()).alias("closing_balance"))
    brought = closings.withColumn("closing_balance", F.lag("closing_balance").over(Window.partitionBy("product_id").orderBy("_day")))
    within_day = Window.partitionBy("product_id", "_day").orderBy("_own", "transaction_ts", "transaction_id")
    compared = rows.unionByName(brought.withColumn("_own", F.lit(False)), allowMissingColumns=True).withColumn(
        "previous_balance", F.lag("closing_balance").over(within_day))
    difference = F.round(F.col("closing_balance") - (F.col("previous_balance") + F.col("transaction_amount")), 2)
    return compared.where(F.col("_own")).withColumn("difference", difference).where(F.col("difference") != 0).select(
        "transaction_id", "product_id", "transaction_ts", "previous_balance", "transaction_amount", "closing_balance", "difference")


def average_daily_balances(txns: DataFrame, last_day: dt.date) -> DataFrame:
    """``product_id, month, days_counted, average_balance, lowest_balance`` for each month from an
    account's first transaction to the month of ``last_day``, its end.

    An account's balance on a day is the closing balance of its latest transaction up to the end
    of that day. The first month counts from the day of the first transaction. Transactions
    without an account, a balance or a time take no part.
    """
    days = txns.where(F.col("product_id").isNotNull() & F.col("closing_balance").isNotNull()
                      & (F.col("transaction_date") <= F.lit(last_day)))
    closings = days.groupBy("product_id", F.col("transaction_date").alias("_from")).agg(
        F.max_by("closing_balance", transaction_order()).alias("_balance"))
    # A closing balance holds up to the day before the account's next one.
    following = F.lead("_from").over(Window.partitionBy("product_id").orderBy("_from"))
    held = closings.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.lit(last_day)))
    by_month = held.withColumn("month", F.explode(F.expr("sequence(trunc(_from, 'month'), trunc(_until, 'month'), interval 1 month)")))
    n = F.datediff(F.least("_until", F.last_day("month")), F.greatest("_from", "month")) + 1
    return by_month.withColumn("_days", n).groupBy("product_id", "month").agg(
        F.sum("_days").cast("int").alias("days_counted"),
        (F.sum(F.col("_balance") * F.col("_days")) / F.sum("_days")).alias("average_balance"),
        F.min("_balance").alias("lowest_balance"))
