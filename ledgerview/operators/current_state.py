"""Current-state (one row per natural key) tables built from landed history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.config import RunConfig, epoch_micros
from ledgerview.functions import cleansing as C
from ledgerview.operators.dedup import latest_per_key, latest_where_few_repeat


def ts_literal(ts) -> Column:
    """Timestamp literal independent of the session and Python time zones."""
    return F.timestamp_micros(F.lit(epoch_micros(ts)))


def clean_names(customers: DataFrame) -> DataFrame:
    """Tidy first and last names and compose ``full_name``."""
    return (
        customers.withColumn("first_name", C.title_words(F.col("first_name")))
        .withColumn("last_name", C.title_words(F.col("last_name")))
        .withColumn("full_name", C.full_name(F.col("first_name"), F.col("last_name")))
    )


def clean_emails(customers: DataFrame) -> DataFrame:
    """Normalise ``email``; invalid addresses become NULL and set ``is_email_invalid``."""
    return customers.withColumn("email", C.clean_email(F.col("email"))).withColumn(
        "is_email_invalid", C.email_invalid(F.col("email"))
    )


def clean_phones(customers: DataFrame) -> DataFrame:
    """Add ``mobile_e164`` and ``missing_phone_number_flag`` from the raw ``mobile``."""
    return customers.withColumn("mobile_e164", C.clean_mobile_e164(F.col("mobile"))).withColumn(
        "missing_phone_number_flag", C.phone_missing(F.col("mobile"))
    )


def clean_gender(customers: DataFrame) -> DataFrame:
    """Map free-text ``gender`` onto Male, Female or Unknown."""
    return customers.withColumn("gender", C.clean_gender(F.col("gender")))


def customer_columns(latest: DataFrame) -> DataFrame:
    """Cleaned current-state columns of already-deduplicated snapshot rows."""
    email = C.clean_email(F.col("email"))
    first = C.title_words(F.col("first_name"))
    last = C.title_words(F.col("last_name"))
    return latest.select(
        "customer_id",
        first.alias("first_name"),
        last.alias("last_name"),
        C.full_name(first, last).alias("full_name"),
        email.alias("email"),
        C.clean_mobile_e164(F.col("mobile")).alias("mobile_e164"),
        C.clean_gender(F.col("gender")).alias("gender"),
        "date_of_birth",
        "signup_date",
        F.col("_ingested_at").alias("updated_at"),
        email.isNull().alias("is_email_invalid"),
        C.phone_missing(F.col("mobile")).alias("missing_phone_number_flag"),
    )


def current_customers(snapshots: DataFrame) -> DataFrame:
    """Latest landed version of each customer, cleaned, with quality flags."""
    return customer_columns(latest_per_key(snapshots, "customer_id"))


def enrollment_columns(latest: DataFrame) -> DataFrame:
    return latest.select(
        "product_id",
        "customer_id",
        C.title_words(F.col("product_type")).alias("product_type"),
        "enrollment_date",
        F.col("limit").alias("credit_limit"),
        F.col("_ingested_at").alias("updated_at"),
    )


def current_enrollments(history: DataFrame) -> DataFrame:
    """Latest landed version of each account; product type tidied, limit renamed."""
    return enrollment_columns(latest_per_key(history, "product_id"))


def interaction_columns(latest: DataFrame, cfg: RunConfig) -> DataFrame:
    return latest.select(
        "interaction_id",
        "customer_id",
        C.title_words(F.col("interaction_type")).alias("interaction_type"),
        "interaction_date",
        F.col("_ingested_at").alias("updated_at"),
        (F.col("interaction_date") > F.lit(cfg.run_date)).alias("is_interaction_in_future"),
    )


def current_interactions(history: DataFrame, cfg: RunConfig) -> DataFrame:
    """Latest landed version of each contact; channel tidied, future dates flagged."""
    return interaction_columns(latest_per_key(history, "interaction_id"), cfg)


def transaction_columns(latest: DataFrame, cfg: RunConfig) -> DataFrame:
    amount = F.col("transaction_amount")
    return latest.select(
        "transaction_id",
        "product_id",
        "customer_id",
        "transaction_amount",
        "closing_balance",
        "transaction_ts",
        F.to_date("transaction_ts").alias("transaction_date"),
        F.when(amount >= 0, F.lit("Credit")).otherwise(F.lit("Debit")).alias("transaction_direction"),
        F.abs(amount).alias("transaction_abs_amount"),
        F.col("_ingested_at").alias("updated_at"),
        (F.col("transaction_ts") > ts_literal(cfg.run_ts)).alias("is_transaction_in_future"),
    )


def current_transactions(history: DataFrame, cfg: RunConfig) -> DataFrame:
    """Latest landed version of each transaction with date, direction, absolute
    amount and a future flag (NULL when the event time is NULL)."""
    return transaction_columns(latest_per_key(history, "transaction_id"), cfg)


def exclude_future(events: DataFrame, flag: str) -> DataFrame:
    """Drop future-dated rows (and rows whose flag is NULL) before aggregation."""
    return events.where(~F.col(flag))


def non_future_transactions(current: DataFrame) -> DataFrame:
    return exclude_future(current, "is_transaction_in_future")


# Current-state rule per table: (history table, natural key, rule over the latest rows).
CURRENT_RULES = {
    "current_customers": ("customer_snapshots", "customer_id", lambda latest, cfg: customer_columns(latest)),
    "current_enrollments": ("enrollment_history", "product_id", lambda latest, cfg: enrollment_columns(latest)),
    "current_interactions": ("interaction_history", "interaction_id", interaction_columns),
    "current_transactions": ("transaction_history", "transaction_id", transaction_columns),
}


# Files of a current-state table are sorted by these columns, which its history has too.
FILE_ORDER = {
    "current_customers": ["customer_id"],
    "current_enrollments": ["customer_id", "enrollment_date"],
    "current_interactions": ["customer_id", "interaction_date"],
    "current_transactions": ["customer_id", "transaction_ts"],
}


def latest_rows(table: str, history: DataFrame) -> DataFrame:
    """The history rows that a current-state table is made of, as they landed."""
    key = CURRENT_RULES[table][1]
    # Few transactions are ever corrected; the other tables are small or repeat most of their keys.
    latest = latest_where_few_repeat if table == "current_transactions" else latest_per_key
    return latest(history, key)


def build_current(table: str, history: DataFrame, cfg: RunConfig) -> DataFrame:
    """A current-state table from the whole of its history."""
    return CURRENT_RULES[table][2](latest_rows(table, history), cfg)
