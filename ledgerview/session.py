"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """All event times are UTC; dates derived from timestamps must be UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage there (reliable checkpoints survive lost executors) and
    write their working tables under it. It is read from the session, never
    invented, so a cluster never falls back to machine-local storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
            )
        # A single-machine session has no shared storage to name; its own
        # scratch folder is the one place every task can reach.
        configured = tempfile.mkdtemp(prefix="ledgerview-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shuffle_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def prepare_writes(spark: SparkSession) -> None:
    """Parquet timestamps as INT64 microseconds: unlike INT96 they carry min/max
    statistics, so high-water filters on landing stamps and event times skip
    whole files of append-only history."""
    if spark.conf.get("spark.sql.parquet.outputTimestampType", None) != "TIMESTAMP_MICROS":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


# Parquet history grows about fivefold when its rows are sorted for the latest version of each
# key. From Spark's default splits such a sort would not fit a task's memory and be spilled.
SCAN_SPLIT = "32m"


def prepare_reads(spark: SparkSession) -> None:
    """Scan files in splits whose rows one task can sort in memory, unless the session sets
    a size of its own."""
    name = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(name) in ("134217728b", "134217728", "128MB", "128m"):
        spark.conf.set(name, SCAN_SPLIT)


# Session settings the jobs are designed for: adaptive execution re-plans joins
# with measured sizes, splits skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.files.maxPartitionBytes": SCAN_SPLIT,
}
