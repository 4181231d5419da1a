"""The full data-quality suite: every check of every layer, with its status.

Checks of one table that only count rows (not-null, accepted values, range,
expression) are evaluated together in a single aggregate over that table;
uniqueness and relationships each need one grouped pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.config import RunConfig
from ledgerview.operators import quality as Q
from ledgerview.operators import rollups as R
from ledgerview.operators.dedup import latest_per_key
from ledgerview.schemas import ACCEPTED_VALUES, SEGMENTS

SUITE_COLUMNS = ["layer", "check_name", "table_name", "column_name", "failures", "severity", "status"]
STAGES = ["Active", "At Risk", "Hibernate", "Churned"]
AGE_BANDS = ["Unknown", "Under 18", "18-25", "26-35", "36-50", "51-65", "65+"]


@dataclass(frozen=True)
class CountCheck:
    """A check whose failures are the rows matching ``failing``."""
    layer: str
    check_name: str
    table: str
    column: str
    failing: Column
    severity: str = "error"


def _status(failures: Column, severity: str) -> Column:
    if severity == "warn":
        return F.when(failures > 0, F.lit("warn")).otherwise(F.lit("pass"))
    return F.when(failures > 0, F.lit("error")).otherwise(F.lit("pass"))


def _row(layer, name, table, column, failures: Column, severity) -> list[Column]:
    return [F.lit(layer).alias("layer"), F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"), failures.cast("bigint").alias("failures"),
            F.lit(severity).alias("severity"), _status(failures, severity).alias("status")]


def run_count_checks(df: DataFrame, checks: list[CountCheck]) -> DataFrame:
    """All checks of one table in one aggregate, one output row per check."""
    counts = df.agg(*[F.count_if(c.failing).alias(f"c{i}") for i, c in enumerate(checks)])
    stacked = F.explode(F.array(*[
        F.struct(*_row(c.layer, c.check_name, c.table, c.column, F.col(f"c{i}"), c.severity))
        for i, c in enumerate(checks)]))
    return counts.select(stacked.alias("r")).select("r.*")


def _count_rows(df: DataFrame, layer, name, table, column, severity="error") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(*_row(layer, name, table, column, F.col("n"), severity))


def not_null(layer: str, table: str, column: str) -> CountCheck:
    return CountCheck(layer, "not_null", table, column, F.col(column).isNull())


def accepted(layer: str, table: str, column: str, values: list[str]) -> CountCheck:
    c = F.col(column)
    return CountCheck(layer, "accepted_values", table, column, c.isNotNull() & ~c.isin(*values))


def quality_suite(tables: dict[str, DataFrame], cfg: RunConfig,
                  layers: tuple[str, ...] = ("history", "current", "profile")) -> DataFrame:
    """Run the checks of the requested layers over ``tables`` (history tables,
    current-state tables and ``customer_profile``): one row per check with its
    failure count, severity and status (pass, warn or error)."""
    out: list[DataFrame] = []
    t = tables
    if "history" in layers:
        H = "history"
        out += [
            run_count_checks(t["customer_snapshots"], [not_null(H, "customer_snapshots", "customer_id")]),
            run_count_checks(t["enrollment_history"], [not_null(H, "enrollment_history", c) for c in ("product_id", "customer_id")]),
            run_count_checks(t["interaction_history"], [not_null(H, "interaction_history", c) for c in ("interaction_id", "customer_id")]),
            run_count_checks(t["transaction_history"], [not_null(H, "transaction_history", c) for c in ("transaction_id", "product_id", "customer_id")]),
        ]
        for table, key in (("transaction_history", "transaction_id"), ("interaction_history", "interaction_id")):
            dup = Q.check_unique(t[table], table, key, "_ingested_at")
            out.append(_count_rows(dup, H, "unique", table, f"{key}, _ingested_at"))
    if "current" in layers:
        C = "current"
        cust, enr, ix, tx = (t["current_customers"], t["current_enrollments"],
                             t["current_interactions"], t["current_transactions"])
        out += [
            run_count_checks(cust, [not_null(C, "current_customers", "customer_id"),
                                    accepted(C, "current_customers", "gender", ACCEPTED_VALUES[("current_customers", "gender")]),
                                    CountCheck(C, "threshold", "current_customers", "email", F.col("is_email_invalid"), "warn"),
                                    CountCheck(C, "threshold", "current_customers", "mobile_e164", F.col("missing_phone_number_flag"), "warn")]),
            run_count_checks(enr, [not_null(C, "current_enrollments", c) for c in ("product_id", "customer_id", "product_type")]
                             + [accepted(C, "current_enrollments", "product_type", ACCEPTED_VALUES[("current_enrollments", "product_type")])]),
            run_count_checks(ix, [not_null(C, "current_interactions", c) for c in ("interaction_id", "customer_id")]
                             + [accepted(C, "current_interactions", "interaction_type", ACCEPTED_VALUES[("current_interactions", "interaction_type")])]),
            run_count_checks(tx, [not_null(C, "current_transactions", c) for c in ("transaction_id", "customer_id", "product_id")]
                             + [accepted(C, "current_transactions", "transaction_direction", ACCEPTED_VALUES[("current_transactions", "transaction_direction")])]),
        ]
        for table, df, key in (("current_customers", cust, "customer_id"), ("current_enrollments", enr, "product_id"),
                               ("current_interactions", ix, "interaction_id"), ("current_transactions", tx, "transaction_id")):
            out.append(_count_rows(Q.check_unique(df, table, key), C, "unique", table, key))
        rels = [
            (enr, "current_enrollments", "customer_id", cust, "customer_id"),
            (ix, "current_interactions", "customer_id", cust, "customer_id"),
            (tx, "current_transactions", "customer_id", cust, "customer_id"),
            (tx, "current_transactions", "product_id", enr, "product_id"),
        ]
        for child, name, col, parent, key in rels:
            orphans = Q.check_relationships(child, name, col, parent, key)
            out.append(orphans.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("n")).select(
                *_row(C, "relationships", name, col, F.col("n"), "error")))
    if "profile" in layers:
        G = "profile"
        p = t["customer_profile"]
        rules = Q.profile_expression_rules()
        checks = [not_null(G, "customer_profile", c) for c in (
            "customer_id", "report_date", "customer_segment", "lifecycle_stage", "is_active_customer")]
        checks += [
            accepted(G, "customer_profile", "customer_segment", SEGMENTS),
            accepted(G, "customer_profile", "lifecycle_stage", STAGES),
            accepted(G, "customer_profile", "age_band", AGE_BANDS),
            accepted(G, "customer_profile", "gender", ["Male", "Female", "Unknown"]),
            *[CountCheck(G, "range", "customer_profile", c, Q.out_of_range(c, lo)) for c, lo in Q.PROFILE_RANGE_RULES],
            CountCheck(G, "active_flag", "customer_profile", "is_active_customer", Q.active_flag_is_wrong(cfg.active_window_days)),
            CountCheck(G, "segment_lifecycle", "customer_profile", "customer_segment", Q.segment_contradicts_activity()),
        ]
        checks += [CountCheck(G, f"expression:{name}", "customer_profile", name, ~F.coalesce(pred, F.lit(True)))
                   for name, pred in rules.items()]
        out.append(run_count_checks(p, checks))
        out.append(_count_rows(Q.check_unique(p, "customer_profile", "customer_id"), G, "unique", "customer_profile", "customer_id"))
        rollups = {"product_holdings": R.product_holdings(t["current_enrollments"]),
                   "transaction_rollup": R.transaction_rollup(t["current_transactions"], cfg),
                   "interaction_rollup": R.interaction_rollup(t["current_interactions"], cfg)}
        for name, rollup in rollups.items():
            # Only the key is needed, so the sums are never computed.
            keys = rollup.select("customer_id")
            out.append(run_count_checks(keys, [not_null(G, name, "customer_id")]))
            out.append(_count_rows(Q.check_unique(keys, name, "customer_id"), G, "unique", name, "customer_id"))
        rc = Q.check_row_counts(t["current_customers"], p)
        out.append(_count_rows(rc, G, "row_count_matches_customers", "customer_profile", "customer_id"))
        orphans = Q.check_orphan_transactions(t["current_transactions"], t["current_customers"], t["current_enrollments"])
        out.append(_count_rows(orphans, G, "no_orphan_transactions", "current_transactions", "transaction_id"))
    return reduce(lambda a, b: a.unionByName(b), out).select(*SUITE_COLUMNS)


def quality_suite_history(results: DataFrame) -> DataFrame:
    """Over all runs, per check: ``runs`` that stored it and how many of them passed, warned or
    failed.

    A restarted run stores its checks again under its id; only the latest counts. A check that
    a run skipped counts in ``runs`` alone.
    """
    latest = latest_per_key(results, ["run_id", "check_name"], order="_stored_at")
    return latest.groupBy("check_name").agg(
        F.count("*").alias("runs"), *[F.count_if(F.col("status") == s).alias(f"{s}_runs") for s in ("pass", "warn", "error")])
