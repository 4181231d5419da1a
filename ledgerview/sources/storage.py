"""Writers and the on-disk layout of a warehouse.

Layout under a warehouse root (a folder on shared storage):

* ``history/<table>``: append-only Parquet, one new set of files per run.
* ``_columns/<table>``: the columns that deliveries brought beyond the declared ones.
* ``current/<table>/<run_id>``: current state lies in ranges of its key. A merge writes
  the ranges that it changes anew, and never over a version that may be read.
* ``profile/<run_id>``: the customer profile of a run, partitioned by ``customer_segment``.
* ``quarantine/<extract>``: invalid extract rows, appended per run.
* ``quality/<run_id>``: the quality-suite results of a run.
* ``_journal``: one JSON row per committed step of a run. It records which folders are
  live and lets an interrupted run resume after its last committed layer. A run that stops
  while it writes leaves the earlier version readable.

Folders that are no longer live stay until their owner removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerview.config import UTC, epoch_micros
from ledgerview.schemas import EXTRACT_TYPES, HISTORY_COLUMNS, added_columns, struct_of
from ledgerview.session import checkpoint_dir, prepare_reads, prepare_writes

JOURNAL_SCHEMA = (
    "run_id string, seq bigint, step string, table_name string, path string, "
    "run_ts_micros bigint, stamp_micros bigint, committed_at_micros bigint, detail string"
)

# Current state is stored in ranges of about so many keys each.
KEYS_PER_RANGE = 20_000_000
RANGE = "_range"


@dataclass(frozen=True)
class StoredTable:
    """A current-state table as last committed."""

    schema: T.StructType
    width: int
    newest_micros: int | None
    folders: dict[int, str]


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Replace the table at ``path`` with ``df``, one folder per value of ``by``.

    Static overwrite: every old partition goes, so a value that no longer
    occurs leaves no folder behind, and a filter on ``by`` reads one folder.
    ``rebalance`` lets adaptive execution size the write tasks per value,
    splitting a value that holds a large share of rows, instead of every task
    writing a small file into every folder.
    """
    prepare_writes(df.sparkSession)
    (df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(by).parquet(path))


def write_clustered(df: DataFrame, path: str, by: list[str], partitions: int | None = None) -> None:
    """Write ``df`` to a new ``path`` range-partitioned and sorted by ``by`` so
    each file covers a narrow key range (Parquet min/max statistics then skip
    most files for a point or range read). Rows and values are unchanged."""
    prepare_writes(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    df.repartitionByRange(n, *by).sortWithinPartitions(*by).write.mode("errorifexists").parquet(path)


def compact_table(spark: SparkSession, src: str, dst: str, partition_col: str,
                  max_records_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite a partitioned table stored in many small files into fewer larger
    ones at ``dst`` (never over ``src``, which is being read).

    ``rebalance`` lets adaptive execution size the write tasks, splitting a
    partition that holds a large share of the rows instead of giving it one
    task; ``maxRecordsPerFile`` caps the file size.
    """
    df = spark.read.parquet(src)
    (df.hint("rebalance", partition_col).write.mode("errorifexists")
     .option("maxRecordsPerFile", max_records_per_file).partitionBy(partition_col).parquet(dst))
    return spark.read.parquet(dst)


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


class Warehouse:
    """History, current state, profile, quarantine and journal under one root."""

    def __init__(self, spark: SparkSession, root: str, history_root: str | None = None):
        """``history_root``, when given, is a folder of existing history tables
        (``<table>.parquet``). They are read where they lie and never written; rows that land
        are stored under ``root`` and read together with them."""
        prepare_reads(spark)
        prepare_writes(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.history_root = history_root.rstrip("/") if history_root else None
        self._journal_cache: list | None = None

    # ---- locations
    def landed_path(self, table: str) -> str:
        return f"{self.root}/history/{table}"

    def quarantine_path(self, extract: str) -> str:
        return f"{self.root}/quarantine/{extract}"

    def quality_path(self, run_id: str) -> str:
        return f"{self.root}/quality/{run_id}"

    # ---- journal
    def _rows_or_none(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).json(path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    def journal(self) -> DataFrame:
        return self._rows_or_none(f"{self.root}/_journal", JOURNAL_SCHEMA)

    def journal_rows(self) -> list:
        """The journal is a handful of rows per run, so it is read on the driver
        (once per process; this process's own commits are added as they happen)."""
        if self._journal_cache is None:
            rows = [r.asDict() for r in self.journal().collect()]
            self._journal_cache = sorted(rows, key=lambda r: (r["seq"] or 0))
        return self._journal_cache

    def commit(self, run_id: str, step: str, run_ts: dt.datetime, stamp: dt.datetime,
               table_name: str | None = None, path: str | None = None, detail: dict | None = None) -> None:
        rows = self.journal_rows()
        seq = (rows[-1]["seq"] if rows else 0) + 1
        now = epoch_micros(dt.datetime.now(tz=UTC))
        row = (run_id, seq, step, table_name, path, epoch_micros(run_ts), epoch_micros(stamp), now,
               None if detail is None else json.dumps(detail))
        frame = self.spark.createDataFrame([row], JOURNAL_SCHEMA)
        frame.coalesce(1).write.mode("append").json(f"{self.root}/_journal")
        rows.append(dict(zip(frame.columns, row)))

    # ---- history
    def added_types(self, table: str) -> dict[str, str]:
        """Name and type of each column that a delivery brought beyond the declared ones."""
        rows = self._rows_or_none(f"{self.root}/_columns/{table}", "name string, type string").collect()
        return {r["name"]: r["type"] for r in rows}

    def _history_paths(self, table: str) -> list[str]:
        landed = self.landed_path(table)
        if not self.history_root:
            return [landed]
        try:
            self.spark.read.schema(struct_of(HISTORY_COLUMNS[table])).parquet(landed)
        except AnalysisException as error:  # nothing has landed here yet
            if not is_missing(error):
                raise
            return [f"{self.history_root}/{table}.parquet"]
        return [f"{self.history_root}/{table}.parquet", landed]

    def read_history(self, table: str) -> DataFrame:
        """A history table; one that can't be read stops the run before it writes anything."""
        return self.spark.read.schema(struct_of(HISTORY_COLUMNS[table])).parquet(*self._history_paths(table))

    def read_history_with_added_columns(self, table: str) -> DataFrame:
        """A history table with the columns that deliveries brought beyond the declared ones,
        NULL for rows that landed without them."""
        schema = struct_of(HISTORY_COLUMNS[table])
        for name, kind in self.added_types(table).items():
            schema = schema.add(name, kind)
        return self.spark.read.schema(schema).parquet(*self._history_paths(table))

    def read_landed(self, table: str) -> DataFrame:
        """The rows of a history table that landed in this warehouse."""
        return self.spark.read.schema(struct_of(HISTORY_COLUMNS[table])).parquet(self.landed_path(table))

    def has_history(self, table: str) -> bool:
        """False before the first load, the one time when a missing table is expected."""
        try:
            return self.read_history(table).limit(1).count() > 0
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return False

    def append_history(self, table: str, batch: DataFrame) -> None:
        """Append rows to a history table. Columns beyond the declared ones widen it; one that
        it already has keeps its name and type."""
        declared = HISTORY_COLUMNS[table]
        known = {name.lower(): (name, kind) for name, kind in self.added_types(table).items()}
        new = [(c, batch.schema[c].dataType.simpleString()) for c in added_columns(batch.columns, declared) if c.lower() not in known]
        if new:
            # Written before the rows, so that no stored value is ever without its column.
            self.spark.createDataFrame(new, "name string, type string").coalesce(1).write.mode("append").json(
                f"{self.root}/_columns/{table}")
            known |= {name.lower(): (name, kind) for name, kind in new}
        added = [F.col(c).cast(known[c.lower()][1]).alias(known[c.lower()][0]) for c in added_columns(batch.columns, declared)]
        batch.select(*[c for c, _ in declared], *added).write.mode("append").parquet(self.landed_path(table))

    # ---- current state
    def stored_table(self, table: str, upto: int | None = None) -> StoredTable | None:
        """What is live of a current-state table: for each range the latest committed folder.
        ``upto`` gives the table as it was at that step of the journal."""
        found = None
        for r in self.journal_rows():
            if r["step"] == "current" and r["table_name"] == table and r["detail"] and (upto is None or r["seq"] <= upto):
                d = json.loads(r["detail"])
                folders = {} if d["whole"] or found is None else dict(found.folders)
                folders |= {n: f"{r['path']}/{RANGE}={n}" for n in d["ranges"]}
                newest = [m for m in (d["newest_micros"], None if d["whole"] or found is None else found.newest_micros) if m is not None]
                found = StoredTable(T.StructType.fromJson(d["schema"]), d["width"], max(newest, default=None), folders)
        return found

    def read_current(self, table: str, ranges: list[int] | None = None, upto: int | None = None) -> DataFrame | None:
        """A current-state table, or only some ranges of it, now or as it was at step ``upto``
        of the journal. None before it is first built."""
        stored = self.stored_table(table, upto)
        if stored is None:
            return None
        folders = [path for n, path in stored.folders.items() if ranges is None or n in ranges]
        if not folders:
            return self.spark.createDataFrame([], stored.schema)
        return self.spark.read.schema(stored.schema).parquet(*folders)

    def write_current(self, table: str, rows: DataFrame, key: str, order: list[str], run_id: str,
                      width: int, whole: bool, rule: Callable[[DataFrame], DataFrame] | None = None) -> tuple[str, dict]:
        """Write a whole current-state table, or the ranges that ``rows`` lie in.

        Inside a range, rows are split and sorted by ``order``, so each file covers few of its
        values. ``rule``, when given, makes the table's columns from those of ``rows`` once they
        are in place, so that no column is shuffled that follows from others. Returns what
        ``commit`` needs to make the new folders live.
        """
        path = f"{self.root}/current/{table}/{run_id}"
        in_range = F.expr(f"{key} div {width}")
        rows = rows.repartitionByRange(in_range, *order).sortWithinPartitions(in_range, *order)
        rows = rule(rows) if rule else rows
        (rows.withColumn(RANGE, in_range).write.mode("overwrite").option("compression", "zstd")
         .partitionBy(RANGE).parquet(path))
        written = self.spark.read.schema(T.StructType([rows.schema["updated_at"], T.StructField(RANGE, T.LongType())])).parquet(path)
        newest = {r[0]: r[1] for r in written.groupBy(RANGE).agg(F.max(F.unix_micros("updated_at"))).collect()}
        return path, {"whole": whole, "width": width, "ranges": sorted(newest), "schema": rows.schema.jsonValue(),
                      "newest_micros": max((m for m in newest.values() if m is not None), default=None)}

    # ---- profile
    def write_profile(self, profile: DataFrame, run_id: str) -> str:
        path = f"{self.root}/profile/{run_id}"
        write_partitioned(profile, path, "customer_segment")
        return path

    def read_profile(self) -> DataFrame | None:
        """The profile of the latest run that finished writing one. None before the first."""
        last = self.profile_commit()
        return self.spark.read.parquet(last["path"]) if last else None

    def profile_commit(self) -> dict | None:
        """The journal's row of the profile that is live."""
        return next((r for r in reversed(self.journal_rows()) if r["step"] == "profile"), None)

    # ---- quarantine and checks
    def append_quarantine(self, extract: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.quarantine_path(extract))

    def read_quarantine(self) -> DataFrame:
        schema = "source string, record_id string, bad_column string, bad_value string"
        out = self.spark.createDataFrame([], schema)
        for extract in EXTRACT_TYPES:
            try:
                out = out.unionByName(self.spark.read.schema(schema).parquet(self.quarantine_path(extract)))
            except AnalysisException as error:  # that extract may never have been landed
                if not is_missing(error):
                    raise
        return out

    def read_quality(self, run_id: str) -> DataFrame:
        """The quality-suite results a run stored, one row per check and layer."""
        return self.spark.read.parquet(self.quality_path(run_id))


def range_width(keys: DataFrame, key: str) -> int:
    """How wide ranges of ``key`` must be to hold about ``KEYS_PER_RANGE`` different keys. A few
    keys far from the others get ranges of their own."""
    r = keys.agg(F.percentile_approx(key, [0.01, 0.99]).alias("ends"), F.approx_count_distinct(key).alias("n")).first()
    low, high = r["ends"] or (0, 0)
    return max(1, (high - low + 1) * KEYS_PER_RANGE // max(1, r["n"]))
