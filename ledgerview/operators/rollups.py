"""Per-customer rollups of accounts, transactions and service contacts.

Every rollup is one ``groupBy(customer_id)`` whose aggregates all combine
map-side, so a customer holding a large share of all rows (a settlement
house account, say) is reduced on each mapper before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.config import RunConfig

SAVINGS = "Savings"
CREDIT_CARD = "Credit Card"


def _known_customer(df: DataFrame) -> DataFrame:
    return df.where(F.col("customer_id").isNotNull())


def product_holdings(enrollments: DataFrame) -> DataFrame:
    """Counts by type, card limits, enrollment dates, held types and flags."""
    t = F.col("product_type")
    is_card = t == CREDIT_CARD
    agg = _known_customer(enrollments).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(t == SAVINGS).alias("savings_products"),
        F.count_if(is_card).alias("credit_card_products"),
        F.sum(F.when(is_card, F.col("credit_limit")).otherwise(F.lit(0.0))).alias("total_credit_limit"),
        F.max(F.when(is_card, F.col("credit_limit"))).alias("max_credit_limit"),
        F.min("enrollment_date").alias("first_enrollment_date"),
        F.max("enrollment_date").alias("last_enrollment_date"),
        F.array_sort(F.collect_set(t)).alias("product_types_held"),
    )
    return agg.select(
        "*",
        (F.col("savings_products") > 0).alias("has_savings"),
        (F.col("credit_card_products") > 0).alias("has_credit_card"),
        ((F.col("savings_products") > 0) & (F.col("credit_card_products") > 0)).alias("is_multi_product"),
    )


def _flow_aggs():
    d = F.col("transaction_direction")
    a = F.col("transaction_abs_amount")
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(d == "Credit").alias("credit_transactions"),
        F.count_if(d == "Debit").alias("debit_transactions"),
        F.sum(a).alias("total_transaction_value"),
        F.sum(F.when(d == "Credit", F.col("transaction_amount")).otherwise(F.lit(0.0))).alias("total_inflow"),
        F.sum(F.when(d == "Debit", a).otherwise(F.lit(0.0))).alias("total_outflow"),
        F.avg(a).alias("avg_transaction_value"),
        F.max(a).alias("max_transaction_value"),
    ]


FLOW_COLUMNS = [
    "total_transactions", "credit_transactions", "debit_transactions",
    "total_transaction_value", "total_inflow", "total_outflow",
    "avg_transaction_value", "max_transaction_value",
]
RECENCY_COLUMNS = [
    "first_transaction_date", "last_transaction_date", "days_since_last_transaction",
    "txns_last_90d", "txn_value_last_90d",
]
BALANCE_COLUMNS = ["avg_balance", "min_balance", "max_balance"]


def _recency_aggs(cfg: RunConfig):
    in_window = F.col("transaction_date") >= F.lit(cfg.window_start)
    return [
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.count_if(in_window).alias("txns_last_90d"),
        F.sum(F.when(in_window, F.col("transaction_abs_amount")).otherwise(F.lit(0.0))).alias("txn_value_last_90d"),
    ]


def _days_since_last(cfg: RunConfig):
    return F.datediff(F.lit(cfg.report_date), F.col("last_transaction_date")).alias(
        "days_since_last_transaction"
    )


def _balance_aggs():
    b = F.col("closing_balance")
    return [F.avg(b).alias("avg_balance"), F.min(b).alias("min_balance"), F.max(b).alias("max_balance")]


def transaction_order() -> Column:
    """Event time, then id, as one whole number; NULLs come first.

    A number has a fixed width, so an aggregate that compares it stays a hash aggregate; with
    a struct, Spark would sort all transactions.
    """
    time = F.coalesce(F.unix_micros("transaction_ts"), F.lit(-(1 << 60))).cast("decimal(19,0)")
    number = F.coalesce(F.col("transaction_id").cast("decimal(20,0)") + F.lit(Decimal((1 << 63) + 1)), F.lit(Decimal(0)))
    return (time * F.lit(Decimal(10) ** 18 * 20) + number).cast("decimal(38,0)")


def _latest_balance_agg():
    # Balance of the latest transaction; ties on time go to the highest id.
    return F.max_by("closing_balance", transaction_order()).alias("current_balance")


def transaction_flows(txns: DataFrame) -> DataFrame:
    """Counts by direction, total absolute value, inflow, outflow, mean and max."""
    return _known_customer(txns).groupBy("customer_id").agg(*_flow_aggs())


def balance_stats(txns: DataFrame) -> DataFrame:
    """Mean (per transaction), minimum and maximum closing balance."""
    return _known_customer(txns).groupBy("customer_id").agg(*_balance_aggs())


def transaction_recency(txns: DataFrame, cfg: RunConfig) -> DataFrame:
    """First and last date, days since the last and the trailing-window count and value."""
    agg = _known_customer(txns).groupBy("customer_id").agg(*_recency_aggs(cfg))
    return agg.select(
        "customer_id", "first_transaction_date", "last_transaction_date",
        _days_since_last(cfg), "txns_last_90d", "txn_value_last_90d",
    )


def latest_balance(txns: DataFrame) -> DataFrame:
    """Closing balance of each customer's most recent transaction on any account."""
    return _known_customer(txns).groupBy("customer_id").agg(_latest_balance_agg())


def transaction_rollup(txns: DataFrame, cfg: RunConfig) -> DataFrame:
    """Flows, recency, latest balance and balance statistics in a single aggregate,
    so the transaction table is scanned and shuffled once for the profile."""
    agg = _known_customer(txns).groupBy("customer_id").agg(
        *_flow_aggs(), *_recency_aggs(cfg), _latest_balance_agg(), *_balance_aggs()
    )
    return agg.select(
        "customer_id", *FLOW_COLUMNS,
        "first_transaction_date", "last_transaction_date", _days_since_last(cfg),
        "txns_last_90d", "txn_value_last_90d", "current_balance", *BALANCE_COLUMNS,
    )


def interaction_rollup(interactions: DataFrame, cfg: RunConfig) -> DataFrame:
    """Counts by channel, first and last contact, days since the last, window count."""
    t = F.col("interaction_type")
    agg = _known_customer(interactions).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_interactions"),
        F.count_if(t == "Email").alias("email_interactions"),
        F.count_if(t == "Chat").alias("chat_interactions"),
        F.count_if(t == "Call").alias("call_interactions"),
        F.min("interaction_date").alias("first_interaction_date"),
        F.max("interaction_date").alias("last_interaction_date"),
        F.count_if(F.col("interaction_date") >= F.lit(cfg.window_start)).alias("interactions_last_90d"),
    )
    return agg.select(
        "customer_id", "total_interactions", "email_interactions", "chat_interactions",
        "call_interactions", "first_interaction_date", "last_interaction_date",
        F.datediff(F.lit(cfg.report_date), F.col("last_interaction_date")).alias("days_since_last_interaction"),
        "interactions_last_90d",
    )
