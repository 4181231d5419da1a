"""Landing extracts into append-only history, and merging history into current state.

High-water marks are single scalars (one aggregate row read back), applied
as literals so they reach the scan as pushed-down filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.config import UTC, RunConfig
from ledgerview.operators.current_state import ts_literal
from ledgerview.schemas import HISTORY_COLUMNS, added_columns


def _scalar(df: DataFrame, expr) -> object:
    return df.agg(expr.alias("v")).first()["v"]


def land_typed(valid: DataFrame, history: str, cfg: RunConfig) -> DataFrame:
    """Typed extract rows shaped as rows of ``history``, stamped with the run's
    ingest time; nothing is cleaned or deduplicated. Columns that the delivery has beyond
    the declared ones come last."""
    stamp = ts_literal(cfg.stamp)
    if history == "transaction_history":
        valid = valid.withColumnRenamed("transaction_date", "transaction_ts")
    if history == "customer_snapshots":
        valid = valid.withColumn("snapshot_date", F.lit(cfg.run_date))
    declared = HISTORY_COLUMNS[history]
    return valid.withColumn("_ingested_at", stamp).select(
        *[c for c, _ in declared], *added_columns(valid.columns, declared))


def from_micros(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)


def max_timestamp(df: DataFrame, column: str) -> dt.datetime | None:
    """Greatest value of a timestamp column as an aware UTC datetime (read as
    epoch microseconds, so no time zone of the Python process is involved)."""
    v = _scalar(df, F.unix_micros(F.max(column)))
    return None if v is None else from_micros(v)


EVENT_COLUMN = {
    "transaction_history": "transaction_ts",
    "interaction_history": "interaction_date",
    "enrollment_history": "enrollment_date",
}


def event_mark(history: DataFrame, table: str, cfg: RunConfig) -> dt.datetime | dt.date:
    """The greatest event time in a history table, or the empty-table mark.

    With ``cfg.skip_future_events``, only rows that aren't dated after their own landing
    count; otherwise a single wrong date far ahead keeps later events from landing.
    """
    column = EVENT_COLUMN[table]
    is_time = column == "transaction_ts"
    if cfg.skip_future_events:
        landed = F.col("_ingested_at") if is_time else F.to_date("_ingested_at")
        history = history.where(F.col(column) <= landed)
    found = max_timestamp(history, column) if is_time else _scalar(history, F.max(column))
    empty = cfg.empty_mark_ts if is_time else cfg.empty_mark_ts.date()
    return empty if found is None else found


def land_customer_snapshot(valid: DataFrame, history: DataFrame, cfg: RunConfig) -> DataFrame:
    """The whole extract as a new snapshot, once per day: empty unless the run
    date is later than the newest stored snapshot."""
    last = _scalar(history, F.max("snapshot_date"))
    batch = land_typed(valid, "customer_snapshots", cfg)
    if last is not None and cfg.run_date <= last:
        return batch.limit(0)
    return batch


def land_from(valid: DataFrame, history: str, start: dt.datetime | dt.date, cfg: RunConfig) -> DataFrame:
    """Every row dated at or after ``start``: a high-water mark, or the explicit start of a
    backfill. Rows that have landed before land again, and rows without a date never do."""
    bound = ts_literal(start) if isinstance(start, dt.datetime) else F.lit(start)
    return land_typed(valid, history, cfg).where(F.col(EVENT_COLUMN[history]) >= bound)


def read_new_rows(history: DataFrame, current: DataFrame | None) -> DataFrame:
    """History rows stamped strictly after the newest ``updated_at`` of the
    current table (all rows when there is no current table yet)."""
    return rows_after(history, None if current is None else max_timestamp(current, "updated_at"))


def rows_after(history: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """History rows stamped strictly after ``mark``, or all rows without one."""
    return history if mark is None else history.where(F.col("_ingested_at") > ts_literal(mark))


def upsert_by_key(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace matched rows, insert new ones and keep the rest (keys matched
    NULL-safely so a rerun is idempotent).

    The change set is usually far smaller than the table. Mark it with ``sent_if_few``, and the
    table is filtered without shuffling.
    """
    keys = changes.select(F.col(key).alias("_k")).distinct()
    kept = current.join(keys, current[key].eqNullSafe(keys["_k"]), "left_anti")
    return kept.unionByName(changes.select(*current.columns))
