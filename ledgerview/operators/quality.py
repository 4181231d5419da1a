"""Data-quality checks. Each check returns its violations as a DataFrame; an
empty result means the check passes.

Checks over large tables aggregate first (map-side combined) and only then
join, so a hot key never sends its rows to one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.operators.joins import sent_if_few
from ledgerview.session import checkpoint_dir


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- not null
def check_not_null(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column: ``table_name, column_name, null_rows`` (0 passes).

    All columns of a table are counted in one pass over it.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], columns, "column_name", "null_rows")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint"))


def column_contents(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """How full and how varied each column is: ``table_name, column_name, row_count,
    filled_rows, distinct_values``. Text is compared exactly."""
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("v"))
    # One row per different value first, so that a common one is counted where it lies.
    counts = values.groupBy("v.column_name", "v.value").agg(F.count("*").alias("n"))
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled_rows"),
        F.count("value").alias("distinct_values"))
    return found.select(F.lit(table_name).alias("table_name"), "*")


# ---------------------------------------------------------------- unique
def check_unique(df: DataFrame, table_name: str, key: str, stamp: str | None = None) -> DataFrame:
    """Non-NULL keys (with their landing stamp when given) occurring more than once:
    ``table_name, key_value, ingested_at, occurrences``."""
    group = [key] + ([stamp] if stamp else [])
    dup = (
        df.where(F.col(key).isNotNull())
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    return dup.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("bigint").alias("key_value"),
        (F.col(stamp) if stamp else F.lit(None).cast("timestamp")).alias("ingested_at"),
        "occurrences",
    )


# ---------------------------------------------------------------- accepted values
def check_accepted_values(df: DataFrame, table_name: str, column: str, values: list[str]) -> DataFrame:
    """Distinct values outside ``values`` with counts; comparison is exact and NULL passes."""
    c = F.col(column)
    bad = df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return bad.select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"), "occurrences",
    )


# ---------------------------------------------------------------- relationships
def check_relationships(
    child: DataFrame, child_table: str, child_col: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Non-NULL foreign keys with no parent: ``relationship, orphan_id, occurrences``.

    The child is reduced to one row per key value before the anti-join, so
    the join never sees more rows than there are distinct keys.
    """
    keys = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(child_col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    parents = parent.select(F.col(parent_key).alias(child_col)).where(F.col(child_col).isNotNull())
    orphans = keys.join(parents, child_col, "left_anti")
    return orphans.select(
        F.lit(f"{child_table}.{child_col}").alias("relationship"),
        F.col(child_col).cast("bigint").alias("orphan_id"),
        "occurrences",
    )


# ---------------------------------------------------------------- range / expression
def out_of_range(column: str, lo=None, hi=None) -> Column:
    """Whether a value lies outside inclusive bounds."""
    c = F.col(column)
    bounds = [c < lo] if lo is not None else []
    bounds += [c > hi] if hi is not None else []
    return reduce(Column.__or__, bounds, F.lit(False))


def check_range(df: DataFrame, id_col: str, column: str, lo=None, hi=None) -> DataFrame:
    """Values outside inclusive bounds (NULL passes): ``id, column_name, value``."""
    return df.where(out_of_range(column, lo, hi)).select(
        id_col, F.lit(column).alias("column_name"), F.col(column).cast("double").alias("value")
    )


def check_expression(df: DataFrame, id_col: str, rule: str, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false (NULL passes): ``id, rule``."""
    return df.where(~F.coalesce(predicate, F.lit(True))).select(id_col, F.lit(rule).alias("rule"))


PROFILE_RANGE_RULES = [("total_products", 0), ("total_credit_limit", 0)]


def profile_range_checks(profile: DataFrame) -> DataFrame:
    """Product count and total card limit must not be negative."""
    return _union_all([check_range(profile, "customer_id", c, lo=lo) for c, lo in PROFILE_RANGE_RULES])


def profile_expression_rules() -> dict[str, Column]:
    return {
        "non_negative_flows": (F.col("total_inflow") >= 0) & (F.col("total_outflow") >= 0),
        "total_covers_90d": F.col("total_transactions") >= F.col("txns_last_90d"),
        "products_add_up": F.col("total_products")
        == F.col("savings_products") + F.col("credit_card_products"),
    }


def profile_expression_checks(profile: DataFrame) -> DataFrame:
    """Flows non-negative, total count covers the window count, product counts add up."""
    return _union_all(
        [check_expression(profile, "customer_id", rule, pred) for rule, pred in profile_expression_rules().items()]
    )


# ---------------------------------------------------------------- thresholds
@dataclass(frozen=True)
class ThresholdRule:
    name: str
    failing: Column
    severity: str = "warn"
    warn_above: int = 0
    error_above: int = 5000


def customer_threshold_rules() -> list[ThresholdRule]:
    return [
        ThresholdRule("invalid_email", F.col("is_email_invalid")),
        ThresholdRule("missing_phone", F.col("missing_phone_number_flag")),
    ]


def check_thresholds(df: DataFrame, rules: list[ThresholdRule]) -> DataFrame:
    """Failures per rule graded pass, warn or error: ``rule, failures, severity, status``.

    A rule errors only when its severity is ``error``; a ``warn`` rule never
    fails a build. All rules are counted in one pass.
    """
    counts = df.agg(*[F.count_if(r.failing).alias(r.name) for r in rules])
    rows = []
    for r in rules:
        f = F.col(r.name)
        status = F.when(f > r.warn_above, F.lit("warn")).otherwise(F.lit("pass"))
        if r.severity == "error":
            status = F.when(f > r.error_above, F.lit("error")).otherwise(status)
        rows.append(counts.select(
            F.lit(r.name).alias("rule"), f.cast("bigint").alias("failures"),
            F.lit(r.severity).alias("severity"), status.alias("status"),
        ))
    return _union_all(rows)


# ---------------------------------------------------------------- schema contract
class SchemaContractError(ValueError):
    """A DataFrame does not match its declared columns and types."""


def schema_problems(df: DataFrame, contract: list[tuple[str, str]]) -> list[tuple[str, str, str | None, str | None]]:
    """``(column_name, problem, expected_type, actual_type)`` for every mismatch;
    nullability and column order are ignored."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    expected = dict(contract)
    out = []
    for name, typ in contract:
        if name not in actual:
            out.append((name, "missing", typ, None))
        elif actual[name] != typ:
            out.append((name, "type", typ, actual[name]))
    for name, typ in actual.items():
        if name not in expected:
            out.append((name, "extra", None, typ))
    return out


def check_schema_contract(df: DataFrame, contract: list[tuple[str, str]]) -> DataFrame:
    """Schema mismatches as a DataFrame (built from the schema alone, no data read)."""
    return df.sparkSession.createDataFrame(
        schema_problems(df, contract),
        "column_name string, problem string, expected_type string, actual_type string",
    )


def enforce_schema_contract(df: DataFrame, contract: list[tuple[str, str]]) -> DataFrame:
    """Return ``df`` unchanged, or raise before anything is written."""
    problems = schema_problems(df, contract)
    if problems:
        raise SchemaContractError(f"schema contract violated: {problems}")
    return df


# ---------------------------------------------------------------- cross-table checks
def check_orphan_transactions(txns: DataFrame, customers: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Transactions whose customer or account is NULL or unknown to current state.

    The unknown keys are found from distinct keys and counted. If they are few, they are
    broadcast and the transactions are only read, so a customer holding a large share of all
    transactions never gathers its rows into one task.
    """
    checkpoint_dir(txns.sparkSession)
    t = txns.select("transaction_id", "customer_id", "product_id")

    def unknown(col: str, parent: DataFrame, key: str, flag: str) -> DataFrame:
        used = t.where(F.col(col).isNotNull()).select(col).distinct()
        return sent_if_few(used.join(parent.select(F.col(key).alias(col)), col, "left_anti").withColumn(flag, F.lit(True)).checkpoint())

    flagged = (t.join(unknown("customer_id", customers, "customer_id", "_bad_customer"), "customer_id", "left")
               .join(unknown("product_id", enrollments, "product_id", "_bad_product"), "product_id", "left"))
    return flagged.where(
        F.col("customer_id").isNull() | F.col("product_id").isNull()
        | F.col("_bad_customer").isNotNull() | F.col("_bad_product").isNotNull()
    ).select("transaction_id", "customer_id", "product_id")


def check_row_counts(customers: DataFrame, profile: DataFrame) -> DataFrame:
    """Both counts in one row when they differ; no row when equal."""
    tagged = customers.select(F.lit(1).alias("_c"), F.lit(0).alias("_p")).unionByName(
        profile.select(F.lit(0).alias("_c"), F.lit(1).alias("_p"))
    )
    counts = tagged.agg(
        F.sum("_c").cast("bigint").alias("current_customers_count"),
        F.sum("_p").cast("bigint").alias("profile_count"),
    ).select(
        F.coalesce("current_customers_count", F.lit(0).cast("bigint")).alias("current_customers_count"),
        F.coalesce("profile_count", F.lit(0).cast("bigint")).alias("profile_count"),
    )
    return counts.where(F.col("current_customers_count") != F.col("profile_count"))


def active_flag_is_wrong(active_window_days: int) -> Column:
    """Active although the last activity is outside the window."""
    return F.col("is_active_customer") & (F.col("days_since_last_activity") > active_window_days)


def check_active_flag(profile: DataFrame, active_window_days: int = 90) -> DataFrame:
    """Customers marked active whose last activity is outside the window."""
    return profile.where(active_flag_is_wrong(active_window_days)).select(
        "customer_id", "is_active_customer", "days_since_last_activity")


VALUE_SEGMENTS = ["Private Customer", "Priority Customer", "Mainstream Credit", "Mainstream Saver"]
LAPSED_SEGMENTS = ["At Risk", "Hibernate", "Churned"]


def segment_contradicts_activity() -> Column:
    """An inactive customer in a value segment, or an active one in a lapsed segment."""
    s, a = F.col("customer_segment"), F.col("is_active_customer")
    return (~a & s.isin(*VALUE_SEGMENTS)) | (a & s.isin(*LAPSED_SEGMENTS))


def check_segment_lifecycle(profile: DataFrame) -> DataFrame:
    """Customers whose segment contradicts their active flag."""
    return profile.where(segment_contradicts_activity()).select(
        "customer_id", "customer_segment", "lifecycle_stage", "is_active_customer"
    )
