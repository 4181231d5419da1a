"""Streaming jobs over arriving transaction and contact files.

Every job keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off. Sinks are written per micro-batch into a folder
named after the batch id with overwrite, which makes a replayed batch (after
a failure between writing and committing) replace its own output instead of
duplicating it: exactly-once results from an at-least-once ``foreachBatch``.

State lives in Spark's state store: the latest version per transaction is a
streaming ``max`` over the same ordering the batch rule uses, so the final
result does not depend on the order in which rows arrive. The store keeps its
rows on disk (RocksDB), so the number of keys is not bound by executor memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerview.config import UTC, RunConfig
from ledgerview.operators import activity as ACT
from ledgerview.operators.current_state import exclude_future, transaction_columns, ts_literal
from ledgerview.operators.dedup import latest_per_key
from ledgerview.operators.joins import filter_by_keys
from ledgerview.operators.landing import land_typed
from ledgerview.schemas import HISTORY_COLUMNS, HISTORY_OF
from ledgerview.sources import extracts as EX

BATCH_COLUMN = "batch_id"

# What a query needs to keep its state on disk, within a fixed share of memory per executor. A
# count of all its rows would cost a lookup for each row written.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A state partition is sorted and updated by one task, so it should hold no more than this of
# the source's files.
STATE_PARTITION_BYTES = 16 << 20


def stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files at ``path``, a folder or a pattern, as they appear."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent per-batch output: a replay of ``batch_id`` overwrites itself."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batch outputs under ``path``, with their ``batch_id``."""
    try:
        return spark.read.parquet(path)
    except Exception:  # no batch has written yet
        if schema is None:
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} int")


def state_partitions_for(spark: SparkSession, path: str) -> int:
    """State partitions for a stream over the files at ``path``: one per task that the cluster
    runs at once, or more where these would hold too much each. Only the files are listed."""
    size = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).agg(F.sum("length")).first()[0]
    return max(1, spark.sparkContext.defaultParallelism, -(-(size or 0) // STATE_PARTITION_BYTES))


def _run(writer, checkpoint: str, available_now: bool, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query. Stateful queries fix their number of state partitions at
    their first start (it is kept in the checkpoint); it defaults to the
    cluster's parallelism rather than the batch shuffle setting, since every
    state partition commits files on every micro-batch."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    spark = SparkSession.getActiveSession()
    if spark is None:
        return writer.start()
    n = state_partitions or max(1, spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.shuffle.partitions": str(n), **STATE_STORE_CONF}
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# ----------------------------------------------------------------- landing
def land_extract_stream(source: DataFrame, extract: str, history_path: str, quarantine_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving rows of an extract; valid rows land in history stamped
    with their batch's processing time, invalid rows go to quarantine. No mark is
    applied: every delivered row lands once per occurrence."""

    def land(batch: DataFrame, batch_id: int) -> None:
        stamp = dt.datetime.now(tz=UTC)
        parsed = EX.parse_extract(batch, extract).persist()
        cfg = RunConfig(run_ts=stamp)
        write_batch(land_typed(EX.valid_rows(parsed, extract), HISTORY_OF[extract], cfg),
                    history_path, batch_id)
        write_batch(EX.quarantine_rows(parsed, extract), quarantine_path, batch_id)
        parsed.unpersist()

    return _run(source.writeStream.foreachBatch(land), checkpoint, available_now)


def landed_rows(spark: SparkSession, history_path: str, table: str = "transaction_history") -> DataFrame:
    cols = [c for c, _ in HISTORY_COLUMNS[table]]
    return read_batches(spark, history_path).select(*cols)


# ----------------------------------------------------------------- latest versions
def version_order(df: DataFrame, key: str) -> Column:
    """The latest-version ordering: landing stamp, then the other columns in order."""
    rest = [c for c in df.columns if c not in (key, "_ingested_at")]
    return F.struct(F.col("_ingested_at").alias("_ingested_at"), *[F.col(c).alias(c) for c in rest])


def latest_versions_stream(history: DataFrame, key: str) -> DataFrame:
    """Streaming aggregate: for each key, the greatest version seen so far."""
    cols = history.columns
    agg = history.groupBy(key).agg(F.max(version_order(history, key)).alias("_v"))
    return agg.select(key, *[F.col("_v")[c].alias(c) for c in cols if c != key]).select(*cols)


def track_latest_versions(history: DataFrame, key: str, versions_path: str, checkpoint: str,
                          on_batch=None, available_now: bool = True,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Write every change of a key's latest version, per batch, to ``versions_path``.

    ``on_batch`` then gets the rows as written: reading ``changed`` again would update the
    state a second time."""
    spark = history.sparkSession

    def emit(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, versions_path, batch_id)
        if on_batch is not None:
            written = spark.read.schema(changed.schema).parquet(f"{versions_path}/{BATCH_COLUMN}={batch_id}")
            on_batch(written, batch_id)

    writer = latest_versions_stream(history, key).writeStream.outputMode("update").foreachBatch(emit)
    return _run(writer, checkpoint, available_now, state_partitions)


def current_from_versions(spark: SparkSession, versions_path: str, cfg: RunConfig) -> DataFrame:
    """The current transactions table: latest emitted version per id, with the
    current-state columns. Versions of one id only ever increase, so the
    greatest emitted one is the state store's final value."""
    cols = [c for c, _ in HISTORY_COLUMNS["transaction_history"]]
    versions = read_batches(spark, versions_path).select(*cols)
    return transaction_columns(latest_per_key(versions, "transaction_id"), cfg)


# ----------------------------------------------------------------- daily flows
def daily_flow_updater(spark: SparkSession, versions_path: str, daily_path: str, cfg: RunConfig):
    """``foreachBatch`` step that recomputes only the days a batch touched: the
    days of the new versions and of the versions they replace."""
    cols = [c for c, _ in HISTORY_COLUMNS["transaction_history"]]
    day = F.to_date("transaction_ts")

    def update(changed: DataFrame, batch_id: int) -> None:
        new = changed.select(*cols, day.alias("transaction_date"))
        # Folders of other batches alone are read here, none in the first batch.
        earlier = read_batches(spark, versions_path).where(F.col(BATCH_COLUMN) < batch_id).select(
            *cols, day.alias("transaction_date"))
        replaced = filter_by_keys(earlier, new, "transaction_id")
        days = new.select("transaction_date").unionByName(replaced.select("transaction_date")).dropna().distinct().persist()
        # What else lies on these days: ids with a version there that this batch leaves alone.
        on_days = filter_by_keys(filter_by_keys(earlier, days, "transaction_date"), new, "transaction_id", "left_anti")
        kept = latest_per_key(filter_by_keys(earlier, on_days, "transaction_id"), "transaction_id")
        current = filter_by_keys(transaction_columns(new.unionByName(kept), cfg), days, "transaction_date")
        flows = ACT.daily_cash_flows(exclude_future(current, "is_transaction_in_future"))
        # A touched day left with no transactions is reported with zeros.
        out = days.join(flows, "transaction_date", "left").select(
            "transaction_date",
            F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
            F.coalesce("total_inflow", F.lit(0.0)).alias("total_inflow"),
            F.coalesce("total_outflow", F.lit(0.0)).alias("total_outflow"),
            F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        )
        write_batch(out, daily_path, batch_id)
        days.unpersist()

    return update


def latest_daily_flows(spark: SparkSession, daily_path: str) -> DataFrame:
    """Each day's row from the latest batch that recomputed it (days whose
    transactions all moved away are dropped)."""
    rows = read_batches(spark, daily_path)
    latest = latest_per_key(rows.withColumnRenamed(BATCH_COLUMN, "_ingested_at"), "transaction_date")
    return latest.where(F.col("transactions") > 0).select(
        "transaction_date", "transactions", "total_inflow", "total_outflow", "active_customers")


# ----------------------------------------------------------------- customer activity
def customer_activity_stream(transactions: DataFrame, interactions: DataFrame, cfg: RunConfig) -> DataFrame:
    """Streaming per-customer last transaction date (not after the run time) and
    last contact date (not after the run date), from both streams."""
    t = transactions.where(F.col("customer_id").isNotNull() & (F.col("transaction_ts") <= ts_literal(cfg.run_ts))).select(
        "customer_id", F.to_date("transaction_ts").alias("last_transaction_date"),
        F.lit(None).cast("date").alias("last_interaction_date"))
    i = interactions.where(F.col("customer_id").isNotNull() & (F.col("interaction_date") <= F.lit(cfg.run_date))).select(
        "customer_id", F.lit(None).cast("date").alias("last_transaction_date"),
        F.col("interaction_date").alias("last_interaction_date"))
    return t.unionByName(i).groupBy("customer_id").agg(
        F.max("last_transaction_date").alias("last_transaction_date"),
        F.max("last_interaction_date").alias("last_interaction_date"))


def track_customer_activity(transactions: DataFrame, interactions: DataFrame, cfg: RunConfig,
                            sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = customer_activity_stream(transactions, interactions, cfg).writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, sink_path, bid))
    return _run(writer, checkpoint, available_now)


def latest_customer_activity(spark: SparkSession, sink_path: str) -> DataFrame:
    """Per customer, the greatest dates emitted (emitted values only increase)."""
    return read_batches(spark, sink_path).groupBy("customer_id").agg(
        F.max("last_transaction_date").alias("last_transaction_date"),
        F.max("last_interaction_date").alias("last_interaction_date"))
