"""Exact quantile-group scores (``ntile``) computed without a single-task sort.

``ntile(5) OVER (ORDER BY ...)`` with no partition moves every row into one
task. Here each ordering is range-partitioned across the cluster, sorted
within ranges, and fixed with a reliable checkpoint so that the per-range row
counts and the in-range positions come from the same split. A customer's
global position is the running total of the earlier ranges plus its position
inside its range; the running total is a table with one row per range, so
broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerview.session import checkpoint_dir, shuffle_partitions

_SLOT_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_positions(df: DataFrame, order: list[Column], id_col: str, keep: list[str] | None = None) -> DataFrame:
    """``(id_col, position, n)``: 1-based position of each row in ``order``. ``keep`` names the
    columns to return in place of ``id_col``.

    ``order`` must make positions unique (end it with the id), so ties are
    spread across ranges rather than piling into one task.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = shuffle_partitions(spark)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    slot = F.monotonically_increasing_id()
    kept = keep or [id_col]
    indexed = ranged.select(
        *kept,
        F.shiftright(slot, _SLOT_BITS).alias("_range"),
        slot.bitwiseAND(F.lit((1 << _SLOT_BITS) - 1)).alias("_in_range"),
    )
    sizes = indexed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_n"),
    )
    return indexed.join(F.broadcast(offsets), "_range").select(
        *kept,
        (F.col("_offset") + F.col("_in_range") + 1).alias("position"),
        F.col("_n").alias("n"),
    )


def ntile_of_position(position: str, n: str, groups: int = 5) -> Column:
    """Group number that ``ntile(groups)`` gives the row at ``position`` of ``n``.

    The first ``n mod groups`` groups hold ``n div groups + 1`` rows, the rest
    ``n div groups``. Integer arithmetic throughout (SQL ``div``).
    """
    q = f"({n} div {groups})"
    r = f"({n} % {groups})"
    head = f"({r} * ({q} + 1))"
    return F.expr(
        f"CAST(CASE WHEN {position} <= {head} THEN ({position} - 1) div ({q} + 1) + 1 "
        f"ELSE {r} + ({position} - 1 - {head}) div greatest({q}, 1) + 1 END AS INT)"
    )


def quantile_scores(
    df: DataFrame, orders: dict[str, list[Column]], id_col: str = "customer_id", groups: int = 5
) -> DataFrame:
    """One score column per named ordering, ties broken by ``id_col`` ascending."""
    result = None
    for name, order in orders.items():
        positions = global_positions(df, [*order, F.col(id_col).asc()], id_col)
        scored = positions.select(id_col, ntile_of_position("position", "n", groups).alias(name))
        result = scored if result is None else result.join(scored, id_col)
    return result


def rfm_keys() -> dict[str, list[tuple[str, Column]]]:
    """What each score ranks by, ascending with NULLs first. Recency: inactive customers first,
    then active ones by falling days since activity. Frequency and monetary: transaction count
    and value."""
    active = F.col("is_active_customer")
    return {
        "recency_score": [("k_active", active), ("k_days", F.when(active, -F.col("days_since_last_activity")))],
        "frequency_score": [("k_count", F.col("total_transactions"))],
        "monetary_score": [("k_value", F.col("total_transaction_value"))],
    }


RFM_INPUT_COLUMNS = [
    "customer_id", "is_active_customer", "days_since_last_activity",
    "total_transactions", "total_transaction_value",
]


def group_firsts(df: DataFrame, names: list[str], id_col: str, groups: int = 5) -> list[tuple]:
    """The first row of each quantile group but the lowest, when ``df`` is in ascending order of
    ``names``, which end with the id."""
    positions = global_positions(df, [F.col(c).asc() for c in names], id_col, keep=names)
    starts = ntile_of_position("position", "n", groups) > ntile_of_position("(position - 1)", "n", groups)
    found = positions.where((F.col("position") > 1) & starts).orderBy("position")
    return [tuple(r) for r in found.select(*names).collect()]


def with_rfm_scores(profile: DataFrame) -> DataFrame:
    """``profile`` with ``recency_score``, ``frequency_score``, ``monetary_score`` and
    ``rfm_total_score``.

    Only the ranked columns are sorted. The rows at which the groups begin, four per score, then
    give everyone's score by comparison, so no row of the profile is shuffled.
    """
    scores = {}
    for name, fields in rfm_keys().items():
        narrow = profile.select(*[c.alias(x) for x, c in fields], "customer_id")
        firsts = group_firsts(narrow, narrow.columns, "customer_id")
        scores[name] = _group_number([*fields, ("customer_id", F.col("customer_id"))], firsts, narrow.schema)
    return profile.withColumns(scores).withColumn(
        "rfm_total_score", F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score"))


def rfm_scores(profile: DataFrame) -> DataFrame:
    """``customer_id, recency_score, frequency_score, monetary_score, rfm_total_score``."""
    return with_rfm_scores(profile.select(*RFM_INPUT_COLUMNS)).select("customer_id", *rfm_keys(), "rfm_total_score")


def _bucket_of(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Number of bounds <= key, by a balanced tree of comparisons (depth log2)."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(key < bounds[mid - 1], _bucket_of(key, bounds, lo, mid - 1)).otherwise(
        _bucket_of(key, bounds, mid, hi))


def _group_number(fields: list[tuple[str, Column]], firsts: list[tuple], schema: T.StructType) -> Column:
    """Number of the group, from 1, in which a row's ``fields`` lie, given where the others begin."""
    bounds = [F.struct(*[F.lit(v).cast(schema[c].dataType).alias(c) for (c, _), v in zip(fields, first)]) for first in firsts]
    key = F.struct(*[value.alias(c) for c, value in fields])
    return (_bucket_of(key, bounds, 0, len(bounds)) + 1).cast("int")


# ----------------------------------------------------------------- approximate ranks
def _sort_key(row_values):
    """Python ordering equal to Spark's ascending, NULLs-first struct ordering."""
    return tuple((v is not None, v) if v is not None else (False, 0) for v in row_values)


def approx_quintiles(df: DataFrame, key_fields: list[tuple[str, Column]], id_col: str, name: str, n: int,
                     sample_rows: int = 100_000, seed: int = 11) -> DataFrame:
    """``id_col`` and ``name``, the quintile of each of the ``n`` rows in ascending
    ``key_fields`` order, ties by id.

    The four cut points are those of about ``sample_rows`` sampled keys, and scores follow
    by comparison: nothing is sorted. A sample of that size places a cut within 0.5 % of
    all rows from where it belongs; up to that size the sample is the whole table.
    """
    names = [c for c, _ in key_fields] + [id_col]
    narrow = df.select(*[c.alias(x) for x, c in key_fields], F.col(id_col))
    sample = narrow if n <= sample_rows else narrow.sample(sample_rows / n, seed)
    keys = sorted((tuple(r) for r in sample.select(*names).collect()), key=_sort_key)
    size, larger = divmod(len(keys), 5)
    firsts = [keys[i] for i in (g * size + min(g, larger) for g in range(1, 5)) if i < len(keys)]
    return narrow.select(id_col, _group_number([(c, F.col(c)) for c in names], firsts, narrow.schema).alias(name))


def rfm_scores_approx(profile: DataFrame, sample_rows: int = 100_000) -> DataFrame:
    """RFM quintiles by sampled cut points: a customer close to a group boundary may get
    the group next to it."""
    # Each ordering reads the input twice; a checkpoint of the narrow columns
    # computes the profile once and keeps every read identical.
    checkpoint_dir(profile.sparkSession)
    narrow = profile.select(*RFM_INPUT_COLUMNS).checkpoint(eager=True)
    n = narrow.count()
    result = None
    for name, fields in rfm_keys().items():
        scored = approx_quintiles(narrow, fields, "customer_id", name, n, sample_rows)
        result = scored if result is None else result.join(scored, "customer_id")
    return result.select(
        "customer_id", "recency_score", "frequency_score", "monetary_score",
        (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).alias("rfm_total_score"),
    )
