"""Bank-wide activity series and as-of lifecycle analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.config import RunConfig
from ledgerview.operators import profile as P


def daily_cash_flows(txns: DataFrame) -> DataFrame:
    """Per transaction date: count, inflow, outflow and distinct transacting customers."""
    d = F.col("transaction_direction")
    return txns.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(d == "Credit", F.col("transaction_amount")).otherwise(F.lit(0.0))).alias("total_inflow"),
        F.coalesce(F.sum(F.when(d == "Debit", F.col("transaction_abs_amount"))), F.lit(0.0)).alias("total_outflow"),
        F.countDistinct("customer_id").alias("active_customers"),
    )


def daily_activity(txns: DataFrame, interactions: DataFrame) -> DataFrame:
    """``activity_date, customer_id`` of every non-future transaction or contact."""
    t = txns.where(F.col("customer_id").isNotNull()).select(
        F.col("transaction_date").alias("activity_date"), "customer_id")
    i = interactions.where(F.col("customer_id").isNotNull()).select(
        F.col("interaction_date").alias("activity_date"), "customer_id")
    return t.unionByName(i)


def active_customers_by_day_approx(activity: DataFrame, start: dt.date, end: dt.date,
                                   rsd: float = 0.008) -> DataFrame:
    """Approximate distinct active customers per day, every day from ``start`` to ``end``.

    HyperLogLog++ sketches merge map-side, so a day (or a customer) holding a
    large share of rows costs one sketch per task, not a shuffle of its rows.
    With ``rsd`` 0.008 (standard error near 0.6 %) a 3 % miss is over five
    standard errors away; small counts are
    nearly exact.
    """
    counts = activity.where(F.col("activity_date").between(F.lit(start), F.lit(end))).groupBy(
        "activity_date").agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers"))
    spark = activity.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("activity_date"))
    return days.join(counts, "activity_date", "left").select(
        "activity_date", F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"))


def balance_percentiles_by_segment(profile: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of current balance per segment
    (rank error at most 1/accuracy of the segment), with the exact count."""
    agg = profile.groupBy("customer_segment").agg(
        F.count("current_balance").alias("customers_with_balance"),
        F.percentile_approx("current_balance", [0.1, 0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select(
        "customer_segment", "customers_with_balance",
        F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90"),
    )


def _as_of_activity(txns: DataFrame, interactions: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per customer and report date: last transaction / contact on or before that
    date and the transaction value up to it, all in one grouped pass."""
    t = txns.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("transaction_date").alias("d"), F.col("transaction_abs_amount").alias("v"),
        F.lit(True).alias("is_txn"))
    i = interactions.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("interaction_date").alias("d"), F.lit(None).cast("double").alias("v"),
        F.lit(False).alias("is_txn"))
    aggs = []
    for k, r in enumerate(dates):
        upto = F.col("d") <= F.lit(r)
        aggs += [
            F.max(F.when(upto & F.col("is_txn"), F.col("d"))).alias(f"lt_{k}"),
            F.max(F.when(upto & ~F.col("is_txn"), F.col("d"))).alias(f"li_{k}"),
            F.sum(F.when(upto & F.col("is_txn"), F.col("v"))).alias(f"val_{k}"),
            F.count_if(upto & F.col("is_txn")).alias(f"n_{k}"),
        ]
    return t.unionByName(i).groupBy("customer_id").agg(*aggs)


def _stage_columns(k: int, r: dt.date, cfg: RunConfig) -> tuple[Column, Column]:
    c = cfg.with_report_date(r)
    days = P.days_since_last_activity(
        F.datediff(F.lit(r), F.col(f"lt_{k}")), F.datediff(F.lit(r), F.col(f"li_{k}")), c)
    return days <= c.active_window_days, P.lifecycle_stage(days, c)


def lifecycle_as_of(customers: DataFrame, txns: DataFrame, interactions: DataFrame,
                    dates: list[dt.date], cfg: RunConfig, holdings: DataFrame | None = None) -> DataFrame:
    """One row per current customer with ``stage_k`` (and ``segment_k`` when
    holdings are given) for each report date, counting only events on or
    before that date."""
    act = _as_of_activity(txns, interactions, dates)
    base = customers.select("customer_id").join(act, "customer_id", "left")
    if holdings is not None:
        base = base.join(holdings.select("customer_id", "total_products", "has_savings", "has_credit_card"),
                         "customer_id", "left")
    cols = [F.col("customer_id")]
    for k, r in enumerate(dates):
        active, stage = _stage_columns(k, r, cfg)
        cols.append(stage.alias(f"stage_{k}"))
        if holdings is not None:
            value = F.when(F.col(f"n_{k}").isNull() | (F.col(f"n_{k}") == 0), F.lit(0.0)).otherwise(F.col(f"val_{k}"))
            seg = P.customer_segment(
                active, stage, value, F.coalesce("has_credit_card", F.lit(False)),
                F.coalesce("has_savings", F.lit(False)), F.coalesce("total_products", F.lit(0)), cfg)
            cols.append(seg.alias(f"segment_{k}"))
    return base.select(*cols)


def monthly_lifecycle_trend(customers: DataFrame, txns: DataFrame, interactions: DataFrame,
                            dates: list[dt.date], cfg: RunConfig) -> DataFrame:
    """Customers per lifecycle stage at each report date."""
    wide = lifecycle_as_of(customers, txns, interactions, dates, cfg)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r).alias("report_date"), F.col(f"stage_{k}").alias("lifecycle_stage"))
        for k, r in enumerate(dates)]))
    long = wide.select(stacked.alias("s")).select("s.report_date", "s.lifecycle_stage")
    return long.groupBy("report_date", "lifecycle_stage").agg(F.count(F.lit(1)).alias("customers"))


def segment_migration(customers: DataFrame, txns: DataFrame, interactions: DataFrame,
                      holdings: DataFrame, start: dt.date, end: dt.date, cfg: RunConfig) -> DataFrame:
    """Customers per (segment at ``start``, segment at ``end``) pair."""
    wide = lifecycle_as_of(customers, txns, interactions, [start, end], cfg, holdings)
    return wide.groupBy(F.col("segment_0").alias("from_segment"), F.col("segment_1").alias("to_segment")).agg(
        F.count(F.lit(1)).alias("customers"))


def lifecycle_history(customers: DataFrame, txns: DataFrame, interactions: DataFrame, cfg: RunConfig) -> DataFrame:
    """``customer_id, lifecycle_stage, valid_from, valid_to``: one row for each unbroken run of days
    that a current customer spent in one stage, from their first activity to the report date.

    ``valid_to`` is the first day of the next stage, NULL for the stage on the report date.
    Customers without activity have no rows. A customer's activities are reduced to different
    days before they are followed in order, so no series is longer than the calendar.
    """
    days = daily_activity(txns, interactions).where(F.col("activity_date") <= F.lit(cfg.report_date)).distinct()
    days = days.join(customers.select("customer_id"), "customer_id", "left_semi")
    in_order = Window.partitionBy("customer_id").orderBy("activity_date")
    active_until = F.date_add(F.lag("activity_date").over(in_order), cfg.active_window_days)
    next_activity = F.coalesce(F.lead("activity_date").over(in_order), F.lit(cfg.report_date + dt.timedelta(days=1)))
    # Each day of activity starts the stages that the customer reaches before the next one.
    lapses = {"At Risk": cfg.active_window_days, "Hibernate": cfg.hibernate_window_days, "Churned": cfg.churn_window_days}
    starts = [F.struct(F.lit("Active").alias("stage"), F.col("activity_date").alias("start"))] + [
        F.struct(F.lit(stage).alias("stage"), F.date_add("activity_date", window + 1).alias("start")) for stage, window in lapses.items()]
    reached = days.select("customer_id", "activity_date", active_until.alias("_active_until"), next_activity.alias("_next"))
    still_active = F.coalesce(F.date_sub("activity_date", 1) <= F.col("_active_until"), F.lit(False))
    changes = reached.withColumn("_still_active", still_active).select(
        "customer_id", "activity_date", "_still_active", "_next", F.explode(F.array(*starts)).alias("_s")).where(
        F.when(F.col("_s.stage") == "Active", ~F.col("_still_active")).otherwise(F.col("_s.start") < F.col("_next")))
    return changes.select(
        "customer_id", F.col("_s.stage").alias("lifecycle_stage"), F.col("_s.start").alias("valid_from")).withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from")))
