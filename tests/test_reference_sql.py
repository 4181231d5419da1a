"""Every job with reference SQL returns the same rows as that SQL, on the
regular tables and on the small tables with nulls, repeats and duplicate keys."""

from __future__ import annotations

import pytest

from ledgerview.plans import jobs
from ledgerview.plans import reference_sql as S
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "customer_profile": (jobs.customer_profile, S.CUSTOMER_PROFILE_SQL),
    "current_customers": (jobs.current_customers, S.CURRENT_CUSTOMERS_SQL),
    "current_enrollments": (jobs.current_enrollments, S.CURRENT_ENROLLMENTS_SQL),
    "current_interactions": (jobs.current_interactions, S.CURRENT_INTERACTIONS_SQL),
    "current_transactions": (jobs.current_transactions, S.CURRENT_TRANSACTIONS_SQL),
    "non_future_transactions": (jobs.non_future_transactions, S.NON_FUTURE_TRANSACTIONS_SQL),
    "clean_customer_names": (jobs.clean_customer_names, S.CLEAN_CUSTOMER_NAMES_SQL),
    "clean_customer_emails": (jobs.clean_customer_emails, S.CLEAN_CUSTOMER_EMAILS_SQL),
    "clean_customer_phones": (jobs.clean_customer_phones, S.CLEAN_CUSTOMER_PHONES_SQL),
    "clean_customer_gender": (jobs.clean_customer_gender, S.CLEAN_CUSTOMER_GENDER_SQL),
    "product_holdings": (jobs.product_holdings, S.PRODUCT_HOLDINGS_SQL),
    "transaction_flows": (jobs.transaction_flows, S.TRANSACTION_FLOWS_SQL),
    "balance_stats": (jobs.balance_stats, S.BALANCE_STATS_SQL),
    "transaction_recency": (jobs.transaction_recency, S.TRANSACTION_RECENCY_SQL),
    "latest_balance": (jobs.latest_balance, S.LATEST_BALANCE_SQL),
    "interaction_rollup": (jobs.interaction_rollup, S.INTERACTION_ROLLUP_SQL),
    "customer_rollup_join": (jobs.customer_rollup_join, S.CUSTOMER_ROLLUP_JOIN_SQL),
    "age_bands": (jobs.age_bands, S.AGE_BANDS_SQL),
    "customer_tenure": (jobs.customer_tenure, S.CUSTOMER_TENURE_SQL),
    "last_activity": (jobs.last_activity, S.LAST_ACTIVITY_SQL),
    "lifecycle_stage": (jobs.lifecycle_stage, S.LIFECYCLE_STAGE_SQL),
    "credit_utilisation": (jobs.credit_utilisation, S.CREDIT_UTILISATION_SQL),
    "customer_segment": (jobs.customer_segment, S.CUSTOMER_SEGMENT_SQL),
    "rfm_scores": (jobs.rfm_scores, S.RFM_SCORES_SQL),
    "lifecycle_stage_counts": (jobs.lifecycle_stage_counts, S.LIFECYCLE_STAGE_COUNTS_SQL),
    "segment_overview": (jobs.segment_overview, S.SEGMENT_OVERVIEW_SQL),
    "channel_preference": (jobs.channel_preference, S.CHANNEL_PREFERENCE_SQL),
    "at_risk_early_warning": (jobs.at_risk_early_warning, S.AT_RISK_EARLY_WARNING_SQL),
    "cross_sell_candidates": (jobs.cross_sell_candidates, S.CROSS_SELL_CANDIDATES_SQL),
    "top_value_customers": (jobs.top_value_customers, S.TOP_VALUE_CUSTOMERS_SQL),
    "data_quality_summary": (jobs.data_quality_summary, S.DATA_QUALITY_SUMMARY_SQL),
    "check_not_null": (jobs.check_not_null, S.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, S.CHECK_UNIQUE_SQL),
    "check_accepted_values": (jobs.check_accepted_values, S.CHECK_ACCEPTED_VALUES_SQL),
    "check_relationships": (jobs.check_relationships, S.CHECK_RELATIONSHIPS_SQL),
    "check_range": (jobs.check_range, S.CHECK_RANGE_SQL),
    "check_expressions": (jobs.check_expressions, S.CHECK_EXPRESSIONS_SQL),
    "check_thresholds": (jobs.check_thresholds, S.CHECK_THRESHOLDS_SQL),
    "check_orphan_transactions": (jobs.check_orphan_transactions, S.CHECK_ORPHAN_TRANSACTIONS_SQL),
    "check_row_counts": (jobs.check_row_counts, S.CHECK_ROW_COUNTS_SQL),
    "check_active_flag": (jobs.check_active_flag, S.CHECK_ACTIVE_FLAG_SQL),
    "check_segment_lifecycle": (jobs.check_segment_lifecycle, S.CHECK_SEGMENT_LIFECYCLE_SQL),
    "extract_validation": (jobs.extract_validation, S.EXTRACT_VALIDATION_SQL),
    "land_transactions": (jobs.land_transactions, S.LAND_TRANSACTIONS_SQL),
    "land_interactions": (jobs.land_interactions, S.LAND_INTERACTIONS_SQL),
    "land_enrollments": (jobs.land_enrollments, S.LAND_ENROLLMENTS_SQL),
    "land_customer_snapshot": (jobs.land_customer_snapshot, S.LAND_CUSTOMER_SNAPSHOT_SQL),
    "backfill_transactions": (jobs.backfill_transactions, S.BACKFILL_TRANSACTIONS_SQL),
    "missed_extract_rows": (jobs.missed_extract_rows, S.MISSED_EXTRACT_ROWS_SQL),
    "extract_corrections": (jobs.extract_corrections, S.EXTRACT_CORRECTIONS_SQL),
    "customer_snapshot_changes": (jobs.customer_snapshot_changes, S.CUSTOMER_SNAPSHOT_CHANGES_SQL),
    "customer_versions": (jobs.customer_versions, S.CUSTOMER_VERSIONS_SQL),
    "late_arrivals": (jobs.late_arrivals, S.LATE_ARRIVALS_SQL),
    "future_dated_events": (jobs.future_dated_events, S.FUTURE_DATED_EVENTS_SQL),
    "product_owner_mismatch": (jobs.product_owner_mismatch, S.PRODUCT_OWNER_MISMATCH_SQL),
    "daily_cash_flows": (jobs.daily_cash_flows, S.DAILY_CASH_FLOWS_SQL),
    "monthly_lifecycle_trend": (jobs.monthly_lifecycle_trend, S.MONTHLY_LIFECYCLE_TREND_SQL),
    "segment_migration": (jobs.segment_migration, S.SEGMENT_MIGRATION_SQL),
    "shared_contact_groups": (jobs.shared_contact_groups, S.SHARED_CONTACT_GROUPS_SQL),
    "enrollment_attribution": (jobs.enrollment_attribution, S.ENROLLMENT_ATTRIBUTION_SQL),
    "signup_cohort_retention": (jobs.signup_cohort_retention, S.SIGNUP_COHORT_RETENTION_SQL),
    "customer_value_history": (jobs.customer_value_history, S.CUSTOMER_VALUE_HISTORY_SQL),
    "account_balance_breaks": (jobs.account_balance_breaks, S.ACCOUNT_BALANCE_BREAKS_SQL),
    "average_daily_balances": (jobs.average_daily_balances, S.AVERAGE_DAILY_BALANCES_SQL),
    "lifecycle_history": (jobs.lifecycle_history, S.LIFECYCLE_HISTORY_SQL),
    "landing_run_summary": (jobs.landing_run_summary, S.LANDING_RUN_SUMMARY_SQL),
    "restated_customers": (jobs.restated_customers, S.RESTATED_CUSTOMERS_SQL),
    "quality_suite_history": (jobs.quality_suite_history, S.QUALITY_SUITE_HISTORY_SQL),
    "stream_land_interactions": (lambda spark, root: jobs.stream_land_interactions(spark, root).drop("_ingested_at"),
                                 S.STREAM_LAND_INTERACTIONS_SQL),
    "stream_current_transactions": (jobs.stream_current_transactions, S.STREAM_CURRENT_TRANSACTIONS_SQL),
    "stream_daily_flows": (jobs.stream_daily_flows, S.STREAM_DAILY_FLOWS_SQL),
    "stream_customer_activity": (jobs.stream_customer_activity, S.STREAM_CUSTOMER_ACTIVITY_SQL),
    "full_refresh": (jobs.full_refresh, S.FULL_REFRESH_SQL),
    "write_profile_partitioned": (jobs.write_profile_partitioned, S.WRITE_PROFILE_PARTITIONED_SQL),
    "cluster_current_tables": (jobs.cluster_current_tables, S.CLUSTER_CURRENT_TABLES_SQL),
    "initial_build": (jobs.initial_build, S.INITIAL_BUILD_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    assert_same_rows(job(spark, root), sql, root)
