"""Physical-plan properties that matter at scale, and a hot key holding a third
of all rows. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from ledgerview.config import UTC, RunConfig
from ledgerview.operators import current_state as CS
from ledgerview.operators import dedup
from ledgerview.operators import quality as Q
from ledgerview.operators import rollups as R
from ledgerview.operators.dedup import latest_per_key
from ledgerview.operators.scoring import with_rfm_scores
from ledgerview.plans import jobs
from ledgerview.plans.state import BankState
from ledgerview.sources.storage import Warehouse
from tests.conftest import data_dir

CFG = RunConfig(report_date=dt.date(2025, 7, 1), run_ts=dt.datetime(2025, 7, 10, 12, tzinfo=UTC))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_runs_without_python_evaluation(spark):
    plan = _plan(jobs.state(spark, data_dir("sf0.01")).profile_base)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_rollups_and_dedup_combine_map_side(spark):
    s = jobs.state(spark, data_dir("sf0.01"))
    assert "partial_sum" in _plan(R.transaction_flows(s.non_future_transactions))
    assert "partial_max" in _plan(latest_per_key(s.transaction_history, "transaction_id"))


def _hot_history(spark, n: int):
    t = dt.datetime(2025, 6, 1, tzinfo=UTC)
    df = spark.range(n).select(
        (F.col("id") + 1).alias("transaction_id"),
        (F.col("id") % 7).alias("product_id"),
        F.when(F.col("id") % 3 == 0, F.lit(9)).otherwise(F.col("id") % 500 + 100).alias("customer_id"),
        (F.col("id") % 11 - 5).cast("double").alias("transaction_amount"),
        F.col("id").cast("double").alias("closing_balance"),
        (F.lit(t).cast("timestamp") + F.make_interval(mins=F.col("id").cast("int"))).alias("transaction_ts"),
        F.lit(t).cast("timestamp").alias("_ingested_at"),
    )
    # Every id also arrives a second time with the same stamp (a repeated line).
    return df.unionByName(df)


def test_hot_customer_and_repeated_versions_stay_exact(spark):
    n = 30_000
    history = _hot_history(spark, n)
    current = CS.non_future_transactions(CS.current_transactions(history, CFG))
    assert current.count() == n
    flows = {r["customer_id"]: r for r in R.transaction_flows(current).collect()}
    hot = flows[9]
    assert hot["total_transactions"] == n // 3
    ids = [i for i in range(n) if i % 3 == 0]
    assert hot["total_transaction_value"] == sum(abs(i % 11 - 5) for i in ids)
    latest = R.latest_balance(current).where("customer_id = 9").collect()[0]["current_balance"]
    assert latest == float(max(ids))


def test_rows_of_keys_that_occur_once_are_not_shuffled(spark, monkeypatch):
    history = _hot_history(spark, 500).where("transaction_id % 50 = 0").unionByName(_hot_history(spark, 1000).distinct())
    # Made up: a row without an id, and a corrected amount that landed later.
    history = history.unionByName(history.limit(1).withColumn("transaction_id", F.lit(None).cast("bigint"))).unionByName(
        history.where("transaction_id = 7").withColumns({"transaction_amount": F.lit(70.0), "_ingested_at": F.expr("_ingested_at + INTERVAL 1 DAY")}))
    expected = sorted(CS.current_transactions(history, CFG).collect())
    assert len(expected) == 1000 and expected[6].transaction_amount == 70.0
    stored = history.checkpoint()
    current = CS.build_current("current_transactions", stored, CFG)
    assert "Exchange hashpartitioning" not in _plan(current)
    assert sorted(current.collect()) == expected
    monkeypatch.setattr(dedup, "FEW_KEYS", 0)
    assert sorted(CS.build_current("current_transactions", stored, CFG).collect()) == expected


def test_stored_events_of_a_customer_lie_together(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = BankState(spark, data_dir("sf0.001"), CFG).current_transactions
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    places = stored.select("customer_id", F.input_file_name().alias("file")).distinct()
    files = places.select("file").distinct().count()
    assert files > 4 and places.count() < places.select("customer_id").distinct().count() + 2 * files


def test_derived_columns_are_made_after_rows_are_in_place(spark, scratch_dir):
    history, plans = _hot_history(spark, 1000).distinct().checkpoint(), []

    def rule(latest):
        plans.append(_plan(latest))
        return CS.transaction_columns(latest, CFG)

    path, detail = Warehouse(spark, scratch_dir).write_current(
        "current_transactions", history, "transaction_id", CS.FILE_ORDER["current_transactions"], "first", 400, whole=True, rule=rule)
    assert "rangepartitioning" in plans[0] and "transaction_direction" not in plans[0]
    assert detail["ranges"] == [0, 1, 2]
    stored = [spark.read.parquet(file).collect() for file in glob.glob(f"{path}/*/*.parquet")]
    assert all(rows == sorted(rows, key=lambda r: (r.customer_id, r.transaction_ts)) for rows in stored)
    assert sorted(r for rows in stored for r in rows) == sorted(CS.current_transactions(history, CFG).collect())


def test_scores_do_not_shuffle_the_profile(spark):
    profile = spark.range(1, 998).selectExpr(
        "id AS customer_id", "id % 3 = 0 AS is_active_customer", "CAST(id % 90 AS INT) AS days_since_last_activity",
        "id % 4 AS total_transactions", "IF(id % 5 = 0, NULL, id % 7 / 3) AS total_transaction_value").checkpoint()
    scored = with_rfm_scores(profile)
    assert "Exchange" not in _plan(scored) and "Join" not in _plan(scored)
    profile.createOrReplaceTempView("ranked")
    expected = spark.sql("""SELECT customer_id,
        ntile(5) OVER (ORDER BY is_active_customer, IF(is_active_customer, days_since_last_activity, NULL) DESC NULLS FIRST, customer_id),
        ntile(5) OVER (ORDER BY total_transactions, customer_id),
        ntile(5) OVER (ORDER BY total_transaction_value, customer_id) FROM ranked""")
    assert sorted(scored.select("customer_id", "recency_score", "frequency_score", "monetary_score").collect()) == sorted(expected.collect())


def test_few_unknown_keys_do_not_shuffle_the_transactions(spark):
    transactions = spark.range(1000).selectExpr("id AS transaction_id", "id % 50 AS customer_id", "id % 20 AS product_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        orphans = Q.check_orphan_transactions(transactions, spark.range(49).toDF("customer_id"), spark.range(20).toDF("product_id"))
        plan = _plan(orphans)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r.customer_id for r in orphans.collect()} == {49} and orphans.count() == 20
