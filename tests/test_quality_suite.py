"""The whole suite of checks over small tables with planted faults."""

from __future__ import annotations

import datetime as dt

from ledgerview.config import UTC, RunConfig
from ledgerview.operators.quality_suite import quality_suite

DAY = dt.date(2025, 6, 1)
NOW = dt.datetime(2025, 6, 1, tzinfo=UTC)
TABLES = {
    "customer_snapshots": ("customer_id long", [(1,), (None,)]),
    "enrollment_history": ("product_id long, customer_id long", [(10, 1), (11, None)]),
    "interaction_history": ("interaction_id long, customer_id long, _ingested_at timestamp", [(1, 1, NOW), (1, 1, NOW)]),
    "transaction_history": ("transaction_id long, product_id long, customer_id long, _ingested_at timestamp",
                            [(1, None, 1, NOW), (2, 10, None, NOW), (3, 10, None, NOW)]),
    "current_customers": ("customer_id long, gender string, is_email_invalid boolean, missing_phone_number_flag boolean",
                          [(1, "Male", True, False), (2, "M", False, False)]),
    "current_enrollments": ("product_id long, customer_id long, product_type string, credit_limit double, enrollment_date date",
                            [(10, 1, "Savings", None, DAY), (11, 9, "Loan", None, DAY)]),
    "current_interactions": ("interaction_id long, customer_id long, interaction_type string, interaction_date date",
                             [(1, 1, "Email", DAY), (2, None, "Fax", DAY)]),
    "current_transactions": (
        "transaction_id long, customer_id long, product_id long, transaction_direction string, transaction_amount double, "
        "transaction_abs_amount double, closing_balance double, transaction_ts timestamp, transaction_date date",
        [(1, 1, 10, "Credit", 5.0, 5.0, 5.0, NOW, DAY), (2, 8, 12, "Debit", -5.0, 5.0, 0.0, NOW, DAY)]),
    "customer_profile": (
        "customer_id long, report_date date, customer_segment string, lifecycle_stage string, is_active_customer boolean, "
        "age_band string, gender string, total_products long, total_credit_limit double, days_since_last_activity int, "
        "total_inflow double, total_outflow double, total_transactions long, txns_last_90d long, savings_products long, "
        "credit_card_products long",
        [(1, DAY, "Churned", "Active", True, "26-35", "Male", 3, -1.0, 120, 1.0, 1.0, 1, 2, 1, 1)]),
}
FAULTS = {
    ("history", "not_null", "customer_snapshots", "customer_id"): (1, "error"),
    ("history", "not_null", "enrollment_history", "customer_id"): (1, "error"),
    ("history", "unique", "interaction_history", "interaction_id, _ingested_at"): (1, "error"),
    ("history", "not_null", "transaction_history", "product_id"): (1, "error"),
    ("history", "not_null", "transaction_history", "customer_id"): (2, "error"),
    ("current", "accepted_values", "current_customers", "gender"): (1, "error"),
    ("current", "threshold", "current_customers", "email"): (1, "warn"),
    ("current", "accepted_values", "current_enrollments", "product_type"): (1, "error"),
    ("current", "relationships", "current_enrollments", "customer_id"): (1, "error"),
    ("current", "not_null", "current_interactions", "customer_id"): (1, "error"),
    ("current", "accepted_values", "current_interactions", "interaction_type"): (1, "error"),
    ("current", "relationships", "current_transactions", "customer_id"): (1, "error"),
    ("current", "relationships", "current_transactions", "product_id"): (1, "error"),
    ("profile", "range", "customer_profile", "total_credit_limit"): (1, "error"),
    ("profile", "active_flag", "customer_profile", "is_active_customer"): (1, "error"),
    ("profile", "segment_lifecycle", "customer_profile", "customer_segment"): (1, "error"),
    ("profile", "expression:total_covers_90d", "customer_profile", "total_covers_90d"): (1, "error"),
    ("profile", "expression:products_add_up", "customer_profile", "products_add_up"): (1, "error"),
    ("profile", "row_count_matches_customers", "customer_profile", "customer_id"): (1, "error"),
    ("profile", "no_orphan_transactions", "current_transactions", "transaction_id"): (1, "error"),
}


def test_every_planted_fault_is_counted_and_nothing_else(spark):
    tables = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in TABLES.items()}
    results = quality_suite(tables, RunConfig(report_date=DAY, run_ts=NOW)).collect()
    assert len(results) == 58
    found = {(r.layer, r.check_name, r.table_name, r.column_name): (r.failures, r.status) for r in results}
    assert {check: result for check, result in found.items() if result != (0, "pass")} == FAULTS
