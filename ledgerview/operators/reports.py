"""Business reports over the customer profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pct(part, whole, places: int):
    """100 * part / whole rounded half up, NULL when ``whole`` is 0."""
    return F.round(F.lit(100.0) * part / F.when(whole != 0, whole), places)


def segment_overview(profile: DataFrame) -> DataFrame:
    """Per segment: size, share of the book, mean tenure, value, limit and RFM,
    and card and savings holders. Largest segment first.

    The grand total is a window over the aggregated rows (one per segment),
    never over customers.
    """
    agg = profile.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum((F.col("tenure_years") * 100).cast("bigint")).alias("_tenure"),
        F.count("tenure_years").alias("_tenures"),
        F.avg("total_transaction_value").alias("_value"),
        F.avg("total_credit_limit").alias("_limit"),
        F.avg("rfm_total_score").alias("_rfm"),
        F.count_if(F.col("has_credit_card")).alias("customers_with_cc"),
        F.count_if(F.col("has_savings")).alias("customers_with_savings"),
    )
    book = F.sum("customers").over(Window.partitionBy())
    return agg.select(
        "customer_segment",
        "customers",
        _pct(F.col("customers"), book, 2).alias("pct_of_book"),
        # In whole hundredths, so the mean is rounded only once.
        F.expr("sign(_tenure) * ((2 * abs(_tenure) + _tenures) div (2 * _tenures)) / 100").alias("avg_tenure_years"),
        F.round(F.col("_value"), 2).alias("avg_txn_value"),
        F.round(F.col("_limit"), 2).alias("avg_credit_limit"),
        F.round(F.col("_rfm"), 2).alias("avg_rfm"),
        "customers_with_cc",
        "customers_with_savings",
    ).orderBy(F.col("customers").desc(), F.col("customer_segment").asc())


def channel_preference(profile: DataFrame) -> DataFrame:
    """Per segment: contacts by channel, their shares and the channel to lead with.
    Ties favour Email, then Chat; busiest segment first."""
    agg = profile.groupBy("customer_segment").agg(
        F.sum("email_interactions").alias("email_total"),
        F.sum("chat_interactions").alias("chat_total"),
        F.sum("call_interactions").alias("call_total"),
    )
    e, c, k = F.col("email_total"), F.col("chat_total"), F.col("call_total")
    total = e + c + k
    return agg.select(
        "customer_segment", "email_total", "chat_total", "call_total",
        total.alias("total_interactions"),
        _pct(e, total, 1).alias("pct_email"),
        _pct(c, total, 1).alias("pct_chat"),
        _pct(k, total, 1).alias("pct_call"),
        F.when((e >= c) & (e >= k), F.lit("Email"))
        .when(c >= k, F.lit("Chat"))
        .otherwise(F.lit("Call"))
        .alias("preferred_channel"),
    ).orderBy(F.col("total_interactions").desc(), F.col("customer_segment").asc())


def at_risk_early_warning(profile: DataFrame, min_days: int = 60, max_days: int = 90) -> DataFrame:
    """Active customers last seen ``min_days`` to ``max_days`` days ago, most valuable first."""
    d = F.col("days_since_last_activity")
    return profile.where(F.col("is_active_customer") & d.between(min_days, max_days)).select(
        "customer_id", "full_name", "email", "mobile", "customer_segment",
        "days_since_last_activity", "last_activity_date", "total_transaction_value",
        "total_credit_limit", "rfm_total_score",
    ).orderBy(F.col("total_transaction_value").desc(), F.col("customer_id").asc())


def cross_sell_candidates(profile: DataFrame, min_rfm: int = 10) -> DataFrame:
    """Active savers without a card and with a strong RFM score."""
    return profile.where(
        F.col("is_active_customer") & F.col("has_savings") & ~F.col("has_credit_card")
        & (F.col("rfm_total_score") >= min_rfm)
    ).select(
        "customer_id", "full_name", "email", "mobile", "age_band", "tenure_years",
        "total_transaction_value", "avg_balance", "rfm_total_score", "recency_score",
        "frequency_score", "monetary_score",
    ).orderBy(
        F.col("rfm_total_score").desc(), F.col("total_transaction_value").desc(),
        F.col("customer_id").asc(),
    )


def top_value_customers(profile: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` most valuable Private and Priority customers (top-k: each task keeps
    its best ``n`` and one task merges them)."""
    return profile.where(
        F.col("customer_segment").isin("Private Customer", "Priority Customer")
    ).select(
        "customer_id", "full_name", "email", "customer_segment", "age_band", "tenure_years",
        "total_products", "total_transaction_value", "total_inflow", "total_outflow",
        "current_balance", "total_credit_limit", "credit_utilisation_ratio",
        "rfm_total_score", "last_activity_date",
    ).orderBy(F.col("total_transaction_value").desc(), F.col("customer_id").asc()).limit(n)


def data_quality_summary(profile: DataFrame) -> DataFrame:
    """One row: customers and the count and share with an invalid email or missing phone."""
    agg = profile.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("is_email_invalid")).alias("invalid_email_count"),
        F.count_if(F.col("missing_phone_number_flag")).alias("missing_phone_count"),
    )
    t = F.col("total_customers")
    return agg.select(
        "total_customers", "invalid_email_count", "missing_phone_count",
        _pct(F.col("invalid_email_count"), t, 2).alias("pct_invalid_email"),
        _pct(F.col("missing_phone_count"), t, 2).alias("pct_missing_phone"),
    )


def lifecycle_stage_counts(stages: DataFrame) -> DataFrame:
    """Customers per lifecycle stage."""
    return stages.groupBy("lifecycle_stage").agg(F.count(F.lit(1)).alias("customers"))
