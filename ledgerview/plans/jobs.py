"""Jobs over a folder of the bank's tables.

Each job takes ``(spark, root)``, where ``root`` holds the history and
extract tables as ``<table>.parquet``, and returns a lazy DataFrame (jobs
that write return what they read back). Runs use the parameters of the
delivered batch: report date 2025-07-01 and run time 2025-07-10 12:00 UTC.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.config import UTC, RunConfig
from ledgerview.operators import activity as ACT
from ledgerview.operators import attribution as AT
from ledgerview.operators import balance_history as BH
from ledgerview.operators import contacts as CT
from ledgerview.operators import current_state as CS
from ledgerview.operators import history_analysis as HA
from ledgerview.operators import landing as L
from ledgerview.operators import profile as P
from ledgerview.operators import propensity as PR
from ledgerview.operators import quality as Q
from ledgerview.operators import quality_suite as QS
from ledgerview.operators import reports as REP
from ledgerview.operators import rollups as R
from ledgerview.operators.scoring import rfm_scores_approx as _rfm_scores_approx
from ledgerview.operators.forecast import customer_value_forecast as _customer_value_forecast
from ledgerview.operators.joins import filter_by_keys
from ledgerview.operators.unusual import unusual_transactions as _unusual_transactions
from ledgerview.plans import pipeline as PL
from ledgerview.plans.state import BankState
from ledgerview.schemas import ACCEPTED_VALUES, EXTRACT_TYPES, HISTORY_OF, PROFILE_COLUMNS
from ledgerview.session import ensure_utc
from ledgerview.sources import extracts as EX
from ledgerview.sources.storage import Warehouse, new_location, write_clustered, write_partitioned
from ledgerview.sources.tables import read_table, table_path
from ledgerview.streaming import jobs as ST

DELIVERY_RUN = RunConfig(report_date=dt.date(2025, 7, 1), run_ts=dt.datetime(2025, 7, 10, 12, tzinfo=UTC))


_STATES: dict[tuple, BankState] = {}


def _input_fingerprint(spark: SparkSession, root: str) -> tuple:
    """Changes with the name, size or time of any data file behind the history tables. Only
    the files are listed; nothing in them is read."""
    files = [spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(root, n)).select(
        F.xxhash64(F.lit(n), "path", "length", "modificationTime").alias("file")) for n in PL.HISTORY_TABLES]
    every = reduce(DataFrame.unionByName, files)
    return tuple(every.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first())


def state(spark: SparkSession, root: str, cfg: RunConfig = DELIVERY_RUN) -> BankState:
    """Current state and profile over ``root``.

    Jobs of one session over the same, unchanged tables share one state, so
    current-state tables are stored once and every report reads the columns it
    needs. Changed input files, also those rewritten in place, give a fresh state.
    """
    key = (spark.sparkContext.applicationId, root, cfg, _input_fingerprint(spark, root))
    if key not in _STATES:
        _STATES.clear()
        _STATES[key] = BankState(spark, root, cfg)
    return _STATES[key]


# ----------------------------------------------------------------- cleansing over history
def _snapshot_rows(spark, root):
    return state(spark, root).customer_snapshots


def clean_customer_names(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned first, last and full names for every snapshot row."""
    df = CS.clean_names(_snapshot_rows(spark, root))
    return df.select("customer_id", "snapshot_date", "first_name", "last_name", "full_name")


def clean_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """Normalised email and invalid flag for every snapshot row."""
    df = CS.clean_emails(_snapshot_rows(spark, root))
    return df.select("customer_id", "snapshot_date", "email", "is_email_invalid")


def clean_customer_phones(spark: SparkSession, root: str) -> DataFrame:
    """E.164 mobile number and missing flag for every snapshot row."""
    df = CS.clean_phones(_snapshot_rows(spark, root))
    return df.select("customer_id", "snapshot_date", "mobile_e164", "missing_phone_number_flag")


def clean_customer_gender(spark: SparkSession, root: str) -> DataFrame:
    """Male, Female or Unknown for every snapshot row."""
    df = CS.clean_gender(_snapshot_rows(spark, root))
    return df.select("customer_id", "snapshot_date", "gender")


# ----------------------------------------------------------------- current state
def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """Latest landed version of each customer, cleaned, with quality flags."""
    return state(spark, root).current_customers


def current_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Latest landed version of each account."""
    return state(spark, root).current_enrollments


def current_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Latest landed version of each service contact, future dates flagged."""
    return state(spark, root).current_interactions


def current_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Latest landed version of each transaction with derived columns."""
    return state(spark, root).current_transactions


def non_future_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Current transactions that are not dated after the run time."""
    return state(spark, root).non_future_transactions


# ----------------------------------------------------------------- rollups
def product_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer account holdings."""
    return R.product_holdings(state(spark, root).current_enrollments)


def transaction_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer cash flows of non-future transactions."""
    return R.transaction_flows(state(spark, root).non_future_transactions)


def balance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer mean, minimum and maximum closing balance."""
    return R.balance_stats(state(spark, root).non_future_transactions)


def transaction_recency(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer transaction recency and trailing-window activity."""
    s = state(spark, root)
    return R.transaction_recency(s.non_future_transactions, s.cfg)


def latest_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer closing balance of the most recent transaction."""
    return R.latest_balance(state(spark, root).non_future_transactions)


def interaction_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer service-contact rollup."""
    s = state(spark, root)
    return R.interaction_rollup(s.non_future_interactions, s.cfg)


def customer_rollup_join(spark: SparkSession, root: str) -> DataFrame:
    """Every current customer joined to all rollups with absent-customer defaults."""
    s = state(spark, root)
    return P.join_customer_rollups(
        s.current_customers, R.product_holdings(s.current_enrollments),
        R.transaction_rollup(s.non_future_transactions, s.cfg),
        R.interaction_rollup(s.non_future_interactions, s.cfg),
    )


# ----------------------------------------------------------------- profile attributes
def age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Whole years of age at the report date and the reporting age band."""
    s = state(spark, root)
    age = P.age_years(F.col("date_of_birth"), s.cfg)
    return s.current_customers.select(
        "customer_id", age.alias("age_years"), P.age_band(age).alias("age_band")
    )


def customer_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Tenure at the report date in days and years."""
    s = state(spark, root)
    days = P.tenure_days(F.col("signup_date"), s.cfg)
    return s.current_customers.select(
        "customer_id", F.lit(s.cfg.report_date).alias("report_date"),
        days.alias("tenure_days"), P.tenure_years(days).alias("tenure_years"),
    )


def last_activity(spark: SparkSession, root: str) -> DataFrame:
    """Days since and date of the last transaction or service contact."""
    return state(spark, root).profile_base.select(
        "customer_id", "days_since_last_activity", "last_activity_date"
    )


def lifecycle_stage(spark: SparkSession, root: str) -> DataFrame:
    """Active flag and lifecycle stage."""
    return state(spark, root).profile_base.select("customer_id", "is_active_customer", "lifecycle_stage")


def credit_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime outflow over total card limit."""
    return state(spark, root).profile_base.select("customer_id", "credit_utilisation_ratio")


def customer_segment(spark: SparkSession, root: str) -> DataFrame:
    """Marketing segment by ordered rules."""
    return state(spark, root).profile_base.select("customer_id", "customer_segment")


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Exact recency, frequency and monetary quintile scores and their total."""
    return state(spark, root).profile.select(
        "customer_id", "recency_score", "frequency_score", "monetary_score", "rfm_total_score")


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """The 63-column customer profile."""
    return state(spark, root).profile


def lifecycle_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current customers per lifecycle stage."""
    return REP.lifecycle_stage_counts(state(spark, root).profile_base)


# ----------------------------------------------------------------- reports
def segment_overview(spark: SparkSession, root: str) -> DataFrame:
    """Segment sizes, shares and means."""
    return REP.segment_overview(state(spark, root).profile)


def channel_preference(spark: SparkSession, root: str) -> DataFrame:
    """Service contacts by channel per segment."""
    return REP.channel_preference(state(spark, root).profile)


def at_risk_early_warning(spark: SparkSession, root: str) -> DataFrame:
    """Active customers last seen 60 to 90 days ago."""
    return REP.at_risk_early_warning(state(spark, root).profile)


def cross_sell_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Active savers without a card and with RFM of 10 or more."""
    return REP.cross_sell_candidates(state(spark, root).profile)


def top_value_customers(spark: SparkSession, root: str) -> DataFrame:
    """The 500 most valuable Private and Priority customers."""
    return REP.top_value_customers(state(spark, root).profile)


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Invalid email and missing phone counts and shares."""
    return REP.data_quality_summary(state(spark, root).profile)


# ----------------------------------------------------------------- checks
def _current_tables(s: BankState) -> dict[str, DataFrame]:
    return {
        "current_customers": s.current_customers,
        "current_enrollments": s.current_enrollments,
        "current_interactions": s.current_interactions,
        "current_transactions": s.current_transactions,
    }


NOT_NULL_COLUMNS = [
    ("customer_snapshots", ["customer_id"]),
    ("enrollment_history", ["product_id", "customer_id"]),
    ("interaction_history", ["interaction_id", "customer_id"]),
    ("transaction_history", ["transaction_id", "product_id", "customer_id"]),
    ("current_customers", ["customer_id"]),
    ("current_enrollments", ["product_id", "customer_id", "product_type"]),
    ("current_interactions", ["interaction_id", "customer_id"]),
    ("current_transactions", ["transaction_id", "customer_id", "product_id"]),
]


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required columns of history and current-state tables."""
    s = state(spark, root)
    frames = {**{n: s.table(n) for n, _ in NOT_NULL_COLUMNS[:4]}, **_current_tables(s)}
    return Q._union_all([Q.check_not_null(frames[t], t, cols) for t, cols in NOT_NULL_COLUMNS])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Versions repeated within one landing run, and repeated current-state keys."""
    s = state(spark, root)
    checks = [
        Q.check_unique(s.transaction_history, "transaction_history", "transaction_id", "_ingested_at"),
        Q.check_unique(s.interaction_history, "interaction_history", "interaction_id", "_ingested_at"),
    ]
    keys = {"current_customers": "customer_id", "current_enrollments": "product_id",
            "current_interactions": "interaction_id", "current_transactions": "transaction_id"}
    for name, df in _current_tables(s).items():
        checks.append(Q.check_unique(df, name, keys[name]))
    return Q._union_all(checks)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned category values outside their accepted lists."""
    tables = _current_tables(state(spark, root))
    return Q._union_all([
        Q.check_accepted_values(tables[t], t, c, values) for (t, c), values in ACCEPTED_VALUES.items()
    ])


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Foreign keys of current-state tables without a parent row."""
    t = _current_tables(state(spark, root))
    cust, enr = t["current_customers"], t["current_enrollments"]
    return Q._union_all([
        Q.check_relationships(enr, "current_enrollments", "customer_id", cust, "customer_id"),
        Q.check_relationships(t["current_interactions"], "current_interactions", "customer_id", cust, "customer_id"),
        Q.check_relationships(t["current_transactions"], "current_transactions", "customer_id", cust, "customer_id"),
        Q.check_relationships(t["current_transactions"], "current_transactions", "product_id", enr, "product_id"),
    ])


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Negative product counts or total card limits in the profile."""
    return Q.profile_range_checks(state(spark, root).profile_base)


def check_expressions(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows breaking the flow, window-count or product-count rules."""
    return Q.profile_expression_checks(state(spark, root).profile_base)


def check_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Invalid-email and missing-phone counts graded pass, warn or error."""
    return Q.check_thresholds(state(spark, root).current_customers, Q.customer_threshold_rules())


def check_orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose customer or account is unknown to current state."""
    s = state(spark, root)
    return Q.check_orphan_transactions(s.current_transactions, s.current_customers, s.current_enrollments)


def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Profile and current-customer counts when they differ."""
    s = state(spark, root)
    return Q.check_row_counts(s.current_customers, s.profile)


def check_active_flag(spark: SparkSession, root: str) -> DataFrame:
    """Active customers whose last activity is outside the window."""
    s = state(spark, root)
    return Q.check_active_flag(s.profile, s.cfg.active_window_days)


def check_segment_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Segments contradicting the active flag."""
    return Q.check_segment_lifecycle(state(spark, root).profile)


# ----------------------------------------------------------------- extracts and landing
BACKFILL_START = dt.datetime(2025, 6, 28, tzinfo=UTC)


def _raw_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def valid_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed, loadable rows of one delivered extract."""
    return EX.valid_rows(EX.parse_extract(_raw_extract(spark, root, name), name), name)


def extract_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the four extracts that cannot be loaded, with the first bad field, read
    back from the quarantine table they were written to."""
    ensure_utc(spark)
    wh = new_warehouse(spark)
    for name in EXTRACT_TYPES:
        wh.append_quarantine(name, EX.quarantine_rows(EX.parse_extract(_raw_extract(spark, root, name), name), name))
    return wh.read_quarantine()


def _landed(spark: SparkSession, root: str, extract: str, batch: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Append what ``batch`` makes of an extract's valid rows and its history to that history,
    and read the new rows back."""
    ensure_utc(spark)
    wh, table = Warehouse(spark, new_location(spark, "warehouse"), history_root=root), HISTORY_OF[extract]
    wh.append_history(table, batch(valid_extract(spark, root, extract), wh.read_history(table)))
    return wh.read_landed(table)


def land_customer_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The delivery run's customer snapshot, appended to history once per day."""
    return _landed(spark, root, "customer_extract", lambda valid, history: L.land_customer_snapshot(valid, history, DELIVERY_RUN))


def _landed_from_mark(spark: SparkSession, root: str, extract: str) -> DataFrame:
    table = HISTORY_OF[extract]
    return _landed(spark, root, extract, lambda valid, history: L.land_from(
        valid, table, L.event_mark(history, table, DELIVERY_RUN), DELIVERY_RUN))


def land_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rows the delivery run appends to transaction history by its high-water mark."""
    return _landed_from_mark(spark, root, "transaction_extract")


def land_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Rows the delivery run appends to interaction history by its day mark."""
    return _landed_from_mark(spark, root, "interaction_extract")


def land_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Rows the delivery run appends to enrollment history by its day mark."""
    return _landed_from_mark(spark, root, "enrollment_extract")


def backfill_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction extract rows landed again from an explicit start, ignoring the mark."""
    return _landed(spark, root, "transaction_extract", lambda valid, history: L.land_from(
        valid, "transaction_history", BACKFILL_START, DELIVERY_RUN))


def missed_extract_rows(spark: SparkSession, root: str) -> DataFrame:
    """Extract transactions the high-water landing would skip and history lacks."""
    s = state(spark, root)
    valid = valid_extract(spark, root, "transaction_extract")
    mark = L.event_mark(s.transaction_history, "transaction_history", s.cfg)
    ts = F.col("transaction_date")
    skipped = valid.where(ts.isNull() | (ts < CS.ts_literal(mark))).select(
        "transaction_id", ts.alias("transaction_ts")
    )
    # History is scanned once and filtered by the extract's ids (broadcast
    # when within bound), instead of shuffling every history id.
    held = filter_by_keys(s.transaction_history.select("transaction_id"), skipped, "transaction_id")
    return skipped.join(held.distinct(), "transaction_id", "left_anti").distinct()


def extract_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Extract amounts that differ from the current stored version of the same id."""
    s = state(spark, root)
    valid = valid_extract(spark, root, "transaction_extract").select(
        "transaction_id", F.col("transaction_amount").alias("extract_amount")
    ).where(F.col("transaction_id").isNotNull())
    # Only versions of ids present in the extract are needed to know their
    # current amount; the latest-version rule is per id, so this is exact.
    versions = filter_by_keys(s.transaction_history, valid, "transaction_id")
    current = CS.current_transactions(versions, s.cfg).select(
        "transaction_id", F.col("transaction_amount").alias("current_amount")
    )
    joined = valid.join(current, "transaction_id")
    return joined.where(~F.col("current_amount").eqNullSafe(F.col("extract_amount"))).select(
        "transaction_id", "current_amount", "extract_amount"
    ).distinct()


# ----------------------------------------------------------------- history analyses
ACTIVITY_START = dt.date(2025, 1, 1)
ACTIVITY_END = dt.date(2025, 7, 9)
MONTH_STARTS_2025 = [dt.date(2025, m, 1) for m in range(1, 8)]
MIGRATION_FROM = dt.date(2025, 4, 1)
MIGRATION_TO = dt.date(2025, 7, 1)


def customer_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customers added, removed or changed between consecutive snapshots."""
    return HA.customer_snapshot_changes(state(spark, root).customer_snapshots)


def customer_versions(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 customer history with validity ranges over snapshot days."""
    return HA.customer_versions(state(spark, root).customer_snapshots)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Late transactions per landing day, to plan backfills."""
    return HA.late_arrivals(state(spark, root).transaction_history)


def future_dated_events(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and contacts dated after the run time."""
    s = state(spark, root)
    return HA.future_dated_events(s.current_transactions, s.current_interactions, s.cfg.run_date)


def product_owner_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Transactions on an account that belongs to another customer."""
    s = state(spark, root)
    return HA.product_owner_mismatch(s.current_transactions, s.current_enrollments)


def daily_cash_flows(spark: SparkSession, root: str) -> DataFrame:
    """Bank-wide daily flows of non-future transactions."""
    return ACT.daily_cash_flows(state(spark, root).non_future_transactions)


def active_customers_by_day_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active customers per day of 2025 to the day before the run."""
    s = state(spark, root)
    activity = ACT.daily_activity(s.non_future_transactions, s.non_future_interactions)
    return ACT.active_customers_by_day_approx(activity, ACTIVITY_START, ACTIVITY_END)


def balance_percentiles_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Approximate balance percentiles per marketing segment."""
    return ACT.balance_percentiles_by_segment(state(spark, root).profile_base)


def monthly_lifecycle_trend(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle stage counts as of each month start of 2025."""
    s = state(spark, root)
    return ACT.monthly_lifecycle_trend(s.current_customers, s.non_future_transactions,
                                       s.non_future_interactions, MONTH_STARTS_2025, s.cfg)


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving between segments from one quarter start to the next."""
    s = state(spark, root)
    return ACT.segment_migration(
        s.current_customers, s.non_future_transactions, s.non_future_interactions,
        R.product_holdings(s.current_enrollments), MIGRATION_FROM, MIGRATION_TO, s.cfg)


def shared_contact_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customers linked through shared cleaned emails or mobile numbers."""
    return CT.shared_contact_groups(state(spark, root).current_customers)


def enrollment_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each opened account with the customer's last service contact before it."""
    s = state(spark, root)
    return AT.enrollment_attribution(s.current_enrollments, s.non_future_interactions)


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each signup month who are still active in each later month."""
    s = state(spark, root)
    return AT.signup_cohort_retention(s.current_customers, s.non_future_transactions, s.non_future_interactions)


def customer_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and month, value, inflow, outflow and closing balance."""
    s = state(spark, root)
    return BH.customer_value_history(s.non_future_transactions, s.cfg.run_date.replace(day=1))


def account_balance_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose closing balance does not follow from the one before."""
    return BH.account_balance_breaks(state(spark, root).non_future_transactions)


def average_daily_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each account's time-weighted balance per month, up to the last full month."""
    s = state(spark, root)
    return BH.average_daily_balances(s.non_future_transactions, s.cfg.report_date - dt.timedelta(days=1))


def lifecycle_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of days that a customer spent in one lifecycle stage."""
    s = state(spark, root)
    return ACT.lifecycle_history(s.current_customers, s.non_future_transactions, s.non_future_interactions, s.cfg)


def landing_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """New, changed and merely repeated keys of each landing run of each history table."""
    ensure_utc(spark)
    keys = {source: key for source, key, _ in CS.CURRENT_RULES.values()}
    return reduce(DataFrame.unionByName, [
        HA.landing_run_summary(read_table(spark, root, table), table, key) for table, key in keys.items()])


def unusual_transactions(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each transaction is for its account and customer, to rank cases for review."""
    return _unusual_transactions(state(spark, root).non_future_transactions)


FORECAST_FROM = dt.date(2025, 4, 1)


def customer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's forecast value for a past quarter, beside what it was."""
    s = state(spark, root)
    return _customer_value_forecast(s.current_customers, s.non_future_transactions, FORECAST_FROM)


REPORTED_ON = dt.date(2025, 6, 1)
REPORTED_AT = dt.datetime(2025, 6, 2, 12, tzinfo=UTC)


def restated_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose value or segment at the June report has changed since it was made."""
    s = state(spark, root)
    return HA.restated_customers(s.current_customers, s.enrollment_history, s.interaction_history, s.transaction_history,
                                 s.cfg.with_report_date(REPORTED_ON), REPORTED_AT)


def quality_suite_history(spark: SparkSession, root: str) -> DataFrame:
    """Per check, how many of all stored suite runs passed, warned or failed."""
    ensure_utc(spark)
    return QS.quality_suite_history(read_table(spark, root, "suite_results"))


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Every data-quality check over history, current state and the profile."""
    s = state(spark, root)
    tables = {n: s.table(n) for n in ("customer_snapshots", "enrollment_history", "interaction_history", "transaction_history")}
    tables.update(_current_tables(s))
    tables["customer_profile"] = s.profile
    return QS.quality_suite(tables, s.cfg)


# ----------------------------------------------------------------- runs and storage
def _extracts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: _raw_extract(spark, root, n) for n in EXTRACT_TYPES}


def new_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse in a new folder under the session's shared checkpoint folder."""
    return Warehouse(spark, new_location(spark, "warehouse"))


def initial_build(spark: SparkSession, root: str) -> DataFrame:
    """First build from the four delivered extracts into empty storage; row counts
    of every written table, read back."""
    return PL.initial_build(spark, new_warehouse(spark), _extracts(spark, root), DELIVERY_RUN)


def column_contents_of_delivery(spark: SparkSession, delivery: str) -> DataFrame:
    """How full and how varied each history column is after a first load from delimited files,
    which lie in ``delivery`` in one folder per extract."""
    ensure_utc(spark)
    wh = new_warehouse(spark)
    extracts = {name: EX.read_delimited_extract(spark, f"{delivery}/{name}", name) for name in EXTRACT_TYPES}
    PL.land_layer(wh, extracts, DELIVERY_RUN, PL.new_run_id(DELIVERY_RUN))
    renamed = {"transaction_date": "transaction_ts"}
    return reduce(DataFrame.unionByName, [
        Q.column_contents(wh.read_history(HISTORY_OF[extract]), HISTORY_OF[extract], [
            renamed.get(c, c) for c, _ in declared]) for extract, declared in EXTRACT_TYPES.items()])


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Current state and profile rebuilt from the history tables alone; row counts
    of the rebuilt tables, read back."""
    wh = Warehouse(spark, new_location(spark, "warehouse"), history_root=root)
    return PL.full_refresh(spark, wh, DELIVERY_RUN)


def write_profile_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Rows per segment partition of the profile written with one folder per segment."""
    path = new_location(spark, "profile")
    profile = Q.enforce_schema_contract(state(spark, root).profile, PROFILE_COLUMNS)
    write_partitioned(profile, path, "customer_segment")
    return spark.read.parquet(path).groupBy("customer_segment").agg(F.count(F.lit(1)).alias("row_count"))


def cluster_current_tables(spark: SparkSession, root: str) -> DataFrame:
    """Current transactions and contacts stored in customer / event-date order."""
    s = state(spark, root)
    layouts = {
        "current_transactions": (s.current_transactions, ["customer_id", "transaction_date"]),
        "current_interactions": (s.current_interactions, ["customer_id", "interaction_date"]),
    }
    frames = []
    for name, (df, by) in layouts.items():
        path = new_location(spark, name)
        write_clustered(df, path, by)
        frames.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"))
    return frames[0].unionByName(frames[1])


# ----------------------------------------------------------------- streaming
def _stream_table(spark: SparkSession, root: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    # A table is a file or a folder of part files. Spark takes a stream's plain path for a
    # folder but finds both by a pattern, here one for the last letter.
    path = table_path(root, name)
    return ST.stream_files(spark, f"{path[:-1]}[{path[-1]}]", schema, max_files)


def _stream_landing(spark: SparkSession, root: str, extract: str) -> DataFrame:
    ensure_utc(spark)
    base = new_location(spark, "stream-land")
    schema = _raw_extract(spark, root, extract).schema
    q = ST.land_extract_stream(_stream_table(spark, root, extract, schema), extract,
                               f"{base}/history", f"{base}/quarantine", f"{base}/checkpoint")
    q.awaitTermination()
    return ST.landed_rows(spark, f"{base}/history", HISTORY_OF[extract])


def stream_land_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction extract rows landed as they arrive, read back from history."""
    return _stream_landing(spark, root, "transaction_extract")


def stream_land_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interaction extract rows landed as they arrive, read back from history."""
    return _stream_landing(spark, root, "interaction_extract")


def _history_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return _stream_table(spark, root, name, state(spark, root).table(name).schema)


def stream_current_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Current transactions maintained from the history stream."""
    ensure_utc(spark)
    base = new_location(spark, "stream-current")
    q = ST.track_latest_versions(_history_stream(spark, root, "transaction_history"), "transaction_id",
                                 f"{base}/versions", f"{base}/checkpoint",
                                 state_partitions=ST.state_partitions_for(spark, table_path(root, "transaction_history")))
    q.awaitTermination()
    return ST.current_from_versions(spark, f"{base}/versions", DELIVERY_RUN)


def stream_daily_flows(spark: SparkSession, root: str) -> DataFrame:
    """Daily flows maintained from the history stream, days corrected as versions change."""
    ensure_utc(spark)
    base = new_location(spark, "stream-daily")
    updater = ST.daily_flow_updater(spark, f"{base}/versions", f"{base}/daily", DELIVERY_RUN)
    q = ST.track_latest_versions(_history_stream(spark, root, "transaction_history"), "transaction_id",
                                 f"{base}/versions", f"{base}/checkpoint", on_batch=updater,
                                 state_partitions=ST.state_partitions_for(spark, table_path(root, "transaction_history")))
    q.awaitTermination()
    return ST.latest_daily_flows(spark, f"{base}/daily")


def stream_customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer last transaction and contact dates from both streams."""
    ensure_utc(spark)
    base = new_location(spark, "stream-activity")
    q = ST.track_customer_activity(_history_stream(spark, root, "transaction_history"),
                                   _history_stream(spark, root, "interaction_history"), DELIVERY_RUN,
                                   f"{base}/activity", f"{base}/checkpoint")
    q.awaitTermination()
    return ST.latest_customer_activity(spark, f"{base}/activity")


# ----------------------------------------------------------------- learned scores
def _model_inputs(s: BankState):
    return (s.current_customers, s.non_future_transactions, s.non_future_interactions, s.current_enrollments)


def churn_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Probability of becoming Churned within 180 days, with a risk rank."""
    s = state(spark, root)
    return PR.churn_propensity(*_model_inputs(s), s.cfg)


def cross_sell_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Card-take-up likelihood of active savers without a card, ranked."""
    s = state(spark, root)
    return PR.cross_sell_propensity(s.profile, *_model_inputs(s), s.cfg)


def rfm_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """Learned customer clusters over recency, frequency, value and holdings."""
    out, _ = PR.rfm_kmeans_segments(state(spark, root).profile)
    return out


def rfm_scores_approx(spark: SparkSession, root: str) -> DataFrame:
    """RFM quintile scores from approximate ranks (exact on small inputs)."""
    return _rfm_scores_approx(state(spark, root).profile_base)
