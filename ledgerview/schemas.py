"""Declared schemas: raw extracts, history tables, current state and the profile."""

from __future__ import annotations

from pyspark.sql import types as T

# Declared column types of the four delivered extracts, in delivery order.
EXTRACT_TYPES: dict[str, list[tuple[str, str]]] = {
    "customer_extract": [
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("mobile", "string"),
        ("gender", "string"),
        ("date_of_birth", "date"),
        ("signup_date", "date"),
    ],
    "enrollment_extract": [
        ("product_id", "bigint"),
        ("customer_id", "bigint"),
        ("product_type", "string"),
        ("enrollment_date", "date"),
        ("limit", "double"),
    ],
    "interaction_extract": [
        ("interaction_id", "bigint"),
        ("customer_id", "bigint"),
        ("interaction_type", "string"),
        ("interaction_date", "date"),
    ],
    "transaction_extract": [
        ("product_id", "bigint"),
        ("customer_id", "bigint"),
        ("transaction_amount", "double"),
        ("closing_balance", "double"),
        ("transaction_date", "timestamp"),
        ("transaction_id", "bigint"),
    ],
}

# The column that identifies a delivered row. A row without it can't be loaded.
EXTRACT_KEYS = {
    "customer_extract": "customer_id",
    "enrollment_extract": "product_id",
    "interaction_extract": "interaction_id",
    "transaction_extract": "transaction_id",
}

# History table each extract lands in.
HISTORY_OF = {
    "customer_extract": "customer_snapshots",
    "enrollment_extract": "enrollment_history",
    "interaction_extract": "interaction_history",
    "transaction_extract": "transaction_history",
}

def added_columns(columns: list[str], declared: list[tuple[str, str]]) -> list[str]:
    """Those of ``columns`` that a delivery has beyond the declared ones. Names that begin
    with an underscore are the library's own."""
    known = {name.lower() for name, _ in declared}
    return [c for c in columns if c.lower() not in known and not c.startswith("_")]


HISTORY_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "customer_snapshots": [
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("mobile", "string"),
        ("gender", "string"),
        ("date_of_birth", "date"),
        ("signup_date", "date"),
        ("snapshot_date", "date"),
        ("_ingested_at", "timestamp"),
    ],
    "enrollment_history": [
        ("product_id", "bigint"),
        ("customer_id", "bigint"),
        ("product_type", "string"),
        ("enrollment_date", "date"),
        ("limit", "double"),
        ("_ingested_at", "timestamp"),
    ],
    "interaction_history": [
        ("interaction_id", "bigint"),
        ("customer_id", "bigint"),
        ("interaction_type", "string"),
        ("interaction_date", "date"),
        ("_ingested_at", "timestamp"),
    ],
    "transaction_history": [
        ("transaction_id", "bigint"),
        ("product_id", "bigint"),
        ("customer_id", "bigint"),
        ("transaction_amount", "double"),
        ("closing_balance", "double"),
        ("transaction_ts", "timestamp"),
        ("_ingested_at", "timestamp"),
    ],
}

# The customer profile contract: 63 columns, names and Spark SQL types, in order.
PROFILE_COLUMNS: list[tuple[str, str]] = [
    ("customer_id", "bigint"),
    ("report_date", "date"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("full_name", "string"),
    ("email", "string"),
    ("mobile", "string"),
    ("gender", "string"),
    ("date_of_birth", "date"),
    ("age_years", "int"),
    ("signup_date", "date"),
    ("tenure_days", "int"),
    ("tenure_years", "decimal(6,2)"),
    ("total_products", "bigint"),
    ("savings_products", "bigint"),
    ("credit_card_products", "bigint"),
    ("total_credit_limit", "double"),
    ("max_credit_limit", "double"),
    ("product_types_held", "array<string>"),
    ("has_savings", "boolean"),
    ("has_credit_card", "boolean"),
    ("is_multi_product", "boolean"),
    ("first_enrollment_date", "date"),
    ("last_enrollment_date", "date"),
    ("total_transactions", "bigint"),
    ("credit_transactions", "bigint"),
    ("debit_transactions", "bigint"),
    ("total_transaction_value", "double"),
    ("total_inflow", "double"),
    ("total_outflow", "double"),
    ("avg_transaction_value", "double"),
    ("max_transaction_value", "double"),
    ("first_transaction_date", "date"),
    ("last_transaction_date", "date"),
    ("days_since_last_transaction", "int"),
    ("txns_last_90d", "bigint"),
    ("txn_value_last_90d", "double"),
    ("current_balance", "double"),
    ("avg_balance", "double"),
    ("min_balance", "double"),
    ("max_balance", "double"),
    ("total_interactions", "bigint"),
    ("email_interactions", "bigint"),
    ("chat_interactions", "bigint"),
    ("call_interactions", "bigint"),
    ("first_interaction_date", "date"),
    ("last_interaction_date", "date"),
    ("days_since_last_interaction", "int"),
    ("interactions_last_90d", "bigint"),
    ("is_email_invalid", "boolean"),
    ("missing_phone_number_flag", "boolean"),
    ("age_band", "string"),
    ("days_since_last_activity", "int"),
    ("last_activity_date", "date"),
    ("is_active_customer", "boolean"),
    ("lifecycle_stage", "string"),
    ("credit_utilisation_ratio", "decimal(10,4)"),
    ("recency_score", "int"),
    ("frequency_score", "int"),
    ("monetary_score", "int"),
    ("rfm_total_score", "int"),
    ("customer_segment", "string"),
    ("_loaded_at", "timestamp"),
]

# Accepted values of the cleaned category columns.
ACCEPTED_VALUES = {
    ("current_customers", "gender"): ["Male", "Female", "Unknown"],
    ("current_enrollments", "product_type"): ["Savings", "Credit Card"],
    ("current_interactions", "interaction_type"): ["Email", "Chat", "Call"],
    ("current_transactions", "transaction_direction"): ["Credit", "Debit"],
}

SEGMENTS = [
    "Private Customer",
    "Priority Customer",
    "Mainstream Credit",
    "Mainstream Saver",
    "Prospect",
    "Other",
    "At Risk",
    "Hibernate",
    "Churned",
]


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "decimal(6,2)": T.DecimalType(6, 2),
    "decimal(10,4)": T.DecimalType(10, 4),
    "array<string>": T.ArrayType(T.StringType()),
}


def spark_type(name: str) -> T.DataType:
    """Spark type of a type name used in the declared schemas."""
    return _SIMPLE_TYPES[name]


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """StructType from (name, Spark SQL type) pairs; every field nullable."""
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in columns])
