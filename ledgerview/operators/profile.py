"""The customer profile: one row per current customer, 63 columns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.config import RunConfig
from ledgerview.operators import rollups as R
from ledgerview.operators.current_state import exclude_future, ts_literal
from ledgerview.operators.joins import FEW_KEYS, filter_by_keys
from ledgerview.operators.scoring import with_rfm_scores
from ledgerview.schemas import PROFILE_COLUMNS

# What a customer has who is absent from a rollup, or whose rows there add nothing up.
# Other rollup columns stay NULL.
_DEFAULTS = {
    **dict.fromkeys(["total_products", "savings_products", "credit_card_products", "total_transactions",
                     "credit_transactions", "debit_transactions", "txns_last_90d", "total_interactions",
                     "email_interactions", "chat_interactions", "call_interactions", "interactions_last_90d"], 0),
    **dict.fromkeys(["total_credit_limit", "max_credit_limit", "total_transaction_value", "total_inflow",
                     "total_outflow", "txn_value_last_90d"], 0.0),
    **dict.fromkeys(["has_savings", "has_credit_card", "is_multi_product"], False),
}

ROLLUP_JOIN_COLUMNS = [
    "customer_id", "first_name", "last_name", "full_name", "email", "mobile", "gender",
    "date_of_birth", "signup_date",
    "total_products", "savings_products", "credit_card_products", "total_credit_limit",
    "max_credit_limit", "product_types_held", "has_savings", "has_credit_card",
    "is_multi_product", "first_enrollment_date", "last_enrollment_date",
    *R.FLOW_COLUMNS, *R.RECENCY_COLUMNS, "current_balance", *R.BALANCE_COLUMNS,
    "total_interactions", "email_interactions", "chat_interactions", "call_interactions",
    "first_interaction_date", "last_interaction_date", "days_since_last_interaction",
    "interactions_last_90d", "is_email_invalid", "missing_phone_number_flag",
]


def _joined_rollups(customers: DataFrame, products: DataFrame, txn_rollup: DataFrame, ix_rollup: DataFrame) -> DataFrame:
    base = customers.select(
        "customer_id", "first_name", "last_name", "full_name", "email",
        F.col("mobile_e164").alias("mobile"), "gender", "date_of_birth", "signup_date",
        "is_email_invalid", "missing_phone_number_flag",
    )
    joined = (
        base.join(products, "customer_id", "left")
        .join(txn_rollup, "customer_id", "left")
        .join(ix_rollup, "customer_id", "left")
    )
    # The outflow of a customer whose debits all lack an amount is unknown, not zero.
    unknown = F.col("total_transactions").isNotNull() & F.col("total_outflow").isNull()
    return joined.withColumn("_outflow_unknown", unknown).fillna(_DEFAULTS).select(*ROLLUP_JOIN_COLUMNS, "_outflow_unknown")


def join_customer_rollups(
    customers: DataFrame, products: DataFrame, txn_rollup: DataFrame, ix_rollup: DataFrame
) -> DataFrame:
    """Left-join every current customer to the rollups. Counts, sums and card limits are 0 and
    holding flags false where a customer is absent or has NULL.

    All inputs are keyed by ``customer_id`` and come out of aggregates that
    are already hash-partitioned on it, so the joins add no further shuffle
    of the rollups. Rollup rows of customers that are not current drop out.
    """
    return _joined_rollups(customers, products, txn_rollup, ix_rollup).select(*ROLLUP_JOIN_COLUMNS)


def age_years(dob: Column, cfg: RunConfig) -> Column:
    """Completed years of age at the report date (negative for later birth dates)."""
    return F.floor(F.months_between(F.lit(cfg.report_date), dob) / 12).cast("int")


def age_band(age: Column) -> Column:
    return (
        F.when(age.isNull(), F.lit("Unknown"))
        .when(age < 18, F.lit("Under 18"))
        .when(age <= 25, F.lit("18-25"))
        .when(age <= 35, F.lit("26-35"))
        .when(age <= 50, F.lit("36-50"))
        .when(age <= 65, F.lit("51-65"))
        .otherwise(F.lit("65+"))
    )


def tenure_days(signup: Column, cfg: RunConfig) -> Column:
    return F.datediff(F.lit(cfg.report_date), signup)


def tenure_years(days: Column) -> Column:
    """Tenure days over 365.25 in exact decimal arithmetic, rounded half up."""
    return (days / F.lit(Decimal("365.25"))).cast("decimal(6,2)")


def days_since_last_activity(dslt: Column, dsli: Column, cfg: RunConfig) -> Column:
    none = F.lit(cfg.no_activity_days)
    return F.least(F.coalesce(dslt, none), F.coalesce(dsli, none))


def last_activity_date(ltd: Column, lid: Column, cfg: RunConfig) -> Column:
    none = F.lit(cfg.no_activity_date)
    return F.greatest(F.coalesce(ltd, none), F.coalesce(lid, none))


def lifecycle_stage(days: Column, cfg: RunConfig) -> Column:
    return (
        F.when(days <= cfg.active_window_days, F.lit("Active"))
        .when(days <= cfg.hibernate_window_days, F.lit("At Risk"))
        .when(days <= cfg.churn_window_days, F.lit("Hibernate"))
        .otherwise(F.lit("Churned"))
    )


def credit_utilisation(outflow: Column, limit: Column) -> Column:
    """Outflow over total card limit to 4 places; NULL unless the limit is positive,
    and NULL when the ratio does not fit decimal(10,4)."""
    return F.when(limit > 0, (outflow / limit).try_cast("decimal(10,4)"))


def customer_segment(
    active: Column, stage: Column, value: Column, card: Column, savings: Column,
    products: Column, cfg: RunConfig,
) -> Column:
    """First matching rule wins; inactive customers take their stage name."""
    return (
        F.when(~active, stage)
        .when(value >= cfg.private_min_value, F.lit("Private Customer"))
        .when(value >= cfg.priority_min_value, F.lit("Priority Customer"))
        .when(card, F.lit("Mainstream Credit"))
        .when(savings, F.lit("Mainstream Saver"))
        .when(products == 0, F.lit("Prospect"))
        .otherwise(F.lit("Other"))
    )


def derive_profile_attributes(joined: DataFrame, cfg: RunConfig) -> DataFrame:
    """Age, tenure, last activity, lifecycle and utilisation over the joined rollups."""
    days = days_since_last_activity(
        F.col("days_since_last_transaction"), F.col("days_since_last_interaction"), cfg
    )
    with_days = joined.select(
        "*",
        F.lit(cfg.report_date).alias("report_date"),
        age_years(F.col("date_of_birth"), cfg).alias("age_years"),
        tenure_days(F.col("signup_date"), cfg).alias("tenure_days"),
        days.alias("days_since_last_activity"),
        last_activity_date(F.col("last_transaction_date"), F.col("last_interaction_date"), cfg)
        .alias("last_activity_date"),
        credit_utilisation(F.when(~F.col("_outflow_unknown"), F.col("total_outflow")), F.col("total_credit_limit"))
        .alias("credit_utilisation_ratio"),
    )
    d = F.col("days_since_last_activity")
    return with_days.select(
        "*",
        tenure_years(F.col("tenure_days")).alias("tenure_years"),
        age_band(F.col("age_years")).alias("age_band"),
        (d <= cfg.active_window_days).alias("is_active_customer"),
        lifecycle_stage(d, cfg).alias("lifecycle_stage"),
    )


def assign_segments(scored: DataFrame, cfg: RunConfig) -> DataFrame:
    return scored.withColumn(
        "customer_segment",
        customer_segment(
            F.col("is_active_customer"), F.col("lifecycle_stage"), F.col("total_transaction_value"),
            F.col("has_credit_card"), F.col("has_savings"), F.col("total_products"), cfg,
        ),
    )


def _rollups_of(customers: DataFrame, enrollments: DataFrame, transactions: DataFrame,
                interactions: DataFrame, cfg: RunConfig) -> DataFrame:
    txns = exclude_future(transactions, "is_transaction_in_future")
    ixs = exclude_future(interactions, "is_interaction_in_future")
    return _joined_rollups(
        customers, R.product_holdings(enrollments), R.transaction_rollup(txns, cfg),
        R.interaction_rollup(ixs, cfg),
    )


def profile_base(
    customers: DataFrame, enrollments: DataFrame, transactions: DataFrame,
    interactions: DataFrame, cfg: RunConfig,
) -> DataFrame:
    """Everything of the profile except the cross-customer RFM scores."""
    joined = _rollups_of(customers, enrollments, transactions, interactions, cfg)
    return assign_segments(derive_profile_attributes(joined, cfg), cfg)


def _with_scores(base: DataFrame, cfg: RunConfig) -> DataFrame:
    """The per-customer part is checkpointed once: the three RFM orderings and
    the scored rows all read it, and a reliable checkpoint keeps a lost
    executor from recomputing the rollups."""
    full = with_rfm_scores(base.checkpoint(eager=True)).withColumn("_loaded_at", ts_literal(cfg.run_ts))
    return full.select(*[c for c, _ in PROFILE_COLUMNS])


def customer_profile(
    customers: DataFrame, enrollments: DataFrame, transactions: DataFrame,
    interactions: DataFrame, cfg: RunConfig,
) -> DataFrame:
    """The 63-column customer profile, one row per current customer."""
    return _with_scores(profile_base(customers, enrollments, transactions, interactions, cfg), cfg)


def refreshed_profile(
    stored: DataFrame, touched: DataFrame, customers: DataFrame, enrollments: DataFrame,
    transactions: DataFrame, interactions: DataFrame, cfg: RunConfig,
) -> DataFrame:
    """The profile when only the customers in ``touched`` (``customer_id``) have other rows, or
    other rows in the trailing windows, than ``stored`` was built from.

    Only their rows are grouped and summed, if they are few. If they are many, everyone's are:
    sums of rows that lie together by customer are far smaller to shuffle than the rows. All
    others keep their stored rollups, from which ages, days since and stages follow for the
    report date at hand. Scores rank everyone anew.
    """
    few = touched.count() <= FEW_KEYS
    touched = F.broadcast(touched) if few else touched

    def theirs(rows: DataFrame) -> DataFrame:
        return filter_by_keys(rows, touched, "customer_id")

    events = [theirs(rows) if few else rows for rows in (enrollments, transactions, interactions)]
    summed = _rollups_of(theirs(customers), *events, cfg)
    on = F.lit(cfg.report_date)
    kept = filter_by_keys(stored, touched, "customer_id", how="left_anti").select(
        *ROLLUP_JOIN_COLUMNS, F.col("credit_utilisation_ratio").isNull().alias("_outflow_unknown")).withColumns({
            "days_since_last_transaction": F.datediff(on, "last_transaction_date"),
            "days_since_last_interaction": F.datediff(on, "last_interaction_date")})
    return _with_scores(assign_segments(derive_profile_attributes(summed.unionByName(kept), cfg), cfg), cfg)


def profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``customer_id, change, changed_columns`` for each customer who is new in the profile
    (``added``, columns NULL) or whose row differs (``changed``, the columns in order of name).

    NULL equals NULL, and so do doubles that differ by less than a billionth of their size,
    since sums depend on the order of their terms. The load time is no change.
    """
    kinds = {c: t for c, t in PROFILE_COLUMNS if c not in ("customer_id", "_loaded_at")}

    def differs(name: str) -> Column:
        old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
        if kinds[name] != "double":
            return ~old.eqNullSafe(new)
        close = F.abs(old - new) < F.greatest(F.abs(old), F.abs(new)) * 1e-9
        return ~(old.eqNullSafe(new) | F.coalesce(close, F.lit(False)))

    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(kinds)]))
    is_new = F.col("old.customer_id").isNull()
    both = after.alias("new").join(before.alias("old"), F.col("new.customer_id") == F.col("old.customer_id"), "left")
    return both.select(
        F.col("new.customer_id").alias("customer_id"), F.when(is_new, "added").otherwise("changed").alias("change"),
        F.when(~is_new, changed).alias("changed_columns")).where("change = 'added' OR size(changed_columns) > 0")
