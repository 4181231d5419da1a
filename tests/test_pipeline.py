"""Multi-run behaviour of the pipeline on small extracts built here.

All names, emails and numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from dataclasses import replace

from pyspark.sql import functions as F

from ledgerview.config import UTC, RunConfig
from ledgerview.operators import landing as L
from ledgerview.operators import profile as P
from ledgerview.operators.joins import sent_if_few
from ledgerview.operators.profile import profile_changes
from ledgerview.plans import pipeline as PL
from ledgerview.session import checkpoint_dir
from ledgerview.sources import storage
from ledgerview.sources.storage import Warehouse, compact_table, write_partitioned

DAY1 = RunConfig(report_date=dt.date(2025, 7, 1), run_ts=dt.datetime(2025, 7, 10, 12, tzinfo=UTC))


def extracts(spark, customers, enrollments, interactions, transactions):
    def frame(rows, cols):
        return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    return {
        "customer_extract": frame(customers, ["customer_id", "first_name", "last_name", "email", "mobile",
                                              "gender", "date_of_birth", "signup_date"]),
        "enrollment_extract": frame(enrollments, ["product_id", "customer_id", "product_type", "enrollment_date", "limit"]),
        "interaction_extract": frame(interactions, ["interaction_id", "customer_id", "interaction_type", "interaction_date"]),
        "transaction_extract": frame(transactions, ["product_id", "customer_id", "transaction_amount", "closing_balance",
                                                    "transaction_date", "transaction_id"]),
    }


CUSTOMERS = [
    ("1", "ana", "reyes", "ana@example.com", "0917-000-0001", "F", "1990-01-01", "2020-01-01"),
    ("2", "ben", "cruz", "BEN@example.com", "", "m", "1985-05-05", "2021-02-02"),
    ("3", "cy", None, "no-at-sign", None, "x", "N/A", "2022-03-03"),  # invalid date of birth: quarantined
]
ENROLLMENTS = [("10", "1", "Savings", "2024-01-01", "0"), ("20", "2", "Credit Card", "2025-07-09", "1,000")]
INTERACTIONS = [("100", "1", "email", "2025-07-08"), ("101", "2", "CHAT", "2025-07-09")]
TRANSACTIONS = [
    ("10", "1", "100.50", "100.50", "2025-07-08 10:00:00", "1000"),
    ("10", "1", "-20", "80.50", "2025-07-09 11:00:00.5", "1001"),
    ("10", "1", "N/A", "0", "2025-07-09 12:00:00", "1002"),  # invalid amount: quarantined
]


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_initial_build_then_same_day_rerun(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    ex = extracts(spark, CUSTOMERS, ENROLLMENTS, INTERACTIONS, TRANSACTIONS)
    first = counts(PL.initial_build(spark, wh, ex, DAY1))
    assert first["customer_snapshots"] == 2 and first["quarantine"] == 3  # bad dob, bad amount, bad limit
    assert first["current_transactions"] == 2 and first["customer_profile"] == 2
    # Same extracts, same day, an hour later: no second snapshot; rows at the marks land again.
    again = counts(PL.daily_run(spark, wh, ex, replace(DAY1, run_ts=DAY1.run_ts + dt.timedelta(hours=1))))
    assert again["customer_snapshots"] == 2
    assert again["transaction_history"] == 3  # the row at the high-water mark again
    assert again["interaction_history"] == 3
    for t in ("current_customers", "current_enrollments", "current_interactions", "current_transactions"):
        assert again[t] == first[t]
    assert len(glob.glob(os.path.join(scratch_dir, "profile", "*", "customer_segment=*"))) >= 1


def test_next_day_change_and_removal(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    PL.initial_build(spark, wh, extracts(spark, CUSTOMERS[:2], ENROLLMENTS[:1], INTERACTIONS, TRANSACTIONS[:2]), DAY1).collect()
    changed = [("1", "ana", "reyes", "ana.new@example.com", "0917-000-0001", "F", "1990-01-01", "2020-01-01")]
    day2 = RunConfig(report_date=dt.date(2025, 7, 1), run_ts=dt.datetime(2025, 7, 11, 12, tzinfo=UTC))
    out = counts(PL.daily_run(spark, wh, extracts(spark, changed, [], [], []), day2))
    assert out["customer_snapshots"] == 3 and out["current_customers"] == 2
    cur = {r["customer_id"]: r for r in wh.read_current("current_customers").collect()}
    assert cur[1]["email"] == "ana.new@example.com"
    assert cur[2]["email"] == "ben@example.com"  # missing from the new snapshot, still current


def test_resume_after_history_commit(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    ex = extracts(spark, CUSTOMERS[:2], ENROLLMENTS, INTERACTIONS, TRANSACTIONS[:2])
    PL.initial_build(spark, wh, ex, DAY1).collect()
    day2 = RunConfig(report_date=dt.date(2025, 7, 1), run_ts=dt.datetime(2025, 7, 11, 12, tzinfo=UTC))
    PL.land_layer(wh, ex, day2, PL.new_run_id(day2))  # the run stops here
    assert PL.unfinished_run(wh) is not None
    resumed = counts(PL.daily_run(spark, wh, ex, replace(day2, ingest_ts=day2.run_ts + dt.timedelta(hours=1))))
    assert resumed["customer_snapshots"] == 4  # one snapshot per day, not a third
    assert PL.unfinished_run(wh) is None
    profile = wh.read_profile().collect()
    assert {r["_loaded_at"] for r in profile} == {dt.datetime(2025, 7, 11, 12)}


def test_backfill_relands_without_deleting(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    ex = extracts(spark, CUSTOMERS[:2], ENROLLMENTS, INTERACTIONS, TRANSACTIONS[:2])
    PL.initial_build(spark, wh, ex, DAY1).collect()
    day2 = RunConfig(report_date=dt.date(2025, 7, 1), run_ts=dt.datetime(2025, 7, 11, 12, tzinfo=UTC))
    out = counts(PL.backfill_run(spark, wh, ex, day2, dt.datetime(2025, 7, 1, tzinfo=UTC)))
    assert out["transaction_history"] == 4 and out["current_transactions"] == 2


def test_partition_overwrite_removes_empty_segment(spark, scratch_dir):
    df = spark.createDataFrame([(1, "A"), (2, "B")], "customer_id bigint, customer_segment string")
    write_partitioned(df, scratch_dir, "customer_segment")
    write_partitioned(df.where("customer_segment = 'A'"), scratch_dir, "customer_segment")
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(scratch_dir, "customer_segment=*"))) == ["customer_segment=A"]
    assert spark.read.parquet(scratch_dir).where("customer_segment = 'A'").count() == 1


def test_compaction_keeps_rows_with_fewer_files(spark, scratch_dir):
    src, dst = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "dst")
    df = spark.range(2000).select(F.col("id").alias("customer_id"), (F.col("id") % 3).cast("string").alias("customer_segment"))
    df.repartition(40).write.partitionBy("customer_segment").parquet(src)  # many small files
    out = compact_table(spark, src, dst, "customer_segment")
    def files(path):
        return len(glob.glob(os.path.join(path, "customer_segment=*", "*.parquet")))

    assert files(dst) < files(src)
    assert sorted(out.collect()) == sorted(spark.read.parquet(src).collect())


def test_upsert_is_idempotent(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k bigint, v string")
    changes = spark.createDataFrame([(2, "B"), (3, "c"), (None, "N")], "k bigint, v string")
    once = L.upsert_by_key(cur, changes, "k")
    twice = L.upsert_by_key(once, changes, "k")
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert sorted(once.collect(), key=str) == sorted([(1, "a"), (2, "B"), (3, "c"), (None, "N")], key=str)


def test_checks_run_after_each_layer(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    PL.initial_build(spark, wh, extracts(spark, CUSTOMERS, ENROLLMENTS, INTERACTIONS, TRANSACTIONS), DAY1).collect()
    run_id = wh.journal_rows()[-1]["run_id"]
    steps = [r["step"] for r in wh.journal_rows() if r["run_id"] == run_id]
    order = ["checks:history", "current", "checks:current", "profile", "checks:profile", "done"]
    positions = [steps.index(s) for s in order]
    assert positions == sorted(positions)
    results = wh.read_quality(run_id)
    assert {r["layer"] for r in results.collect()} == {"history", "current", "profile"}
    assert results.count() == 58


def test_reports_over_stored_warehouse_equal_recomputed(spark, scratch_dir):
    from ledgerview.operators import reports as REP
    from ledgerview.plans.state import BankState

    wh = Warehouse(spark, scratch_dir)
    PL.initial_build(spark, wh, extracts(spark, CUSTOMERS, ENROLLMENTS, INTERACTIONS, TRANSACTIONS), DAY1).collect()
    stored = BankState.from_warehouse(spark, wh, DAY1)
    fresh = BankState(spark, None, DAY1, tables={t: wh.read_history(t) for t in PL.HISTORY_TABLES})
    for report in (REP.segment_overview, REP.data_quality_summary, REP.channel_preference):
        assert sorted(map(tuple, report(stored.profile).collect()), key=str) == \
            sorted(map(tuple, report(fresh.profile).collect()), key=str)
    assert stored.current_transactions.count() == fresh.current_transactions.count()


def test_a_new_column_lands_and_older_rows_read_null(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)

    def land(transactions, day, **added):
        delivery = {"transaction_extract": extracts(spark, CUSTOMERS, ENROLLMENTS, INTERACTIONS, transactions)["transaction_extract"]}
        for name, value in added.items():
            delivery["transaction_extract"] = delivery["transaction_extract"].withColumn(name, F.lit(value))
        cfg = RunConfig(report_date=dt.date(2025, 7, day), run_ts=dt.datetime(2025, 7, day, 12, tzinfo=UTC))
        PL.land_layer(wh, delivery, cfg, f"day-{day}")

    land(TRANSACTIONS, 10)
    land([("10", "1", "5", "85.50", "2025-07-10 13:00:00", "1003")], 11, category="food")
    land([("10", "1", "5", "90.50", "2025-07-11 13:00:00", "1004")], 12)
    rows = wh.read_history_with_added_columns("transaction_history").select("transaction_id", "category").collect()
    assert sorted(map(tuple, rows)) == [(1000, None), (1001, None), (1003, "food"), (1004, None)]
    assert "category" not in wh.read_history("transaction_history").columns


def test_an_added_column_keeps_its_first_name_and_type(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    rows = spark.createDataFrame([(1, 2, "Savings", None, None, DAY1.run_ts)], "product_id bigint, customer_id bigint, "
                                 "product_type string, enrollment_date date, limit double, _ingested_at timestamp")
    for added in (F.lit("7").alias("branch"), F.lit(8).alias("Branch")):
        wh.append_history("enrollment_history", rows.select("*", added))
    table = wh.read_history_with_added_columns("enrollment_history")
    assert table.columns[-1] == "branch" and sorted(r.branch for r in table.collect()) == ["7", "8"]


def _transactions_history(spark, ids, stamp):
    return spark.createDataFrame([(i, i % 7, i % 50, 1.0 * i, 0.0, stamp, stamp) for i in ids],
                                 "transaction_id bigint, product_id bigint, customer_id bigint, transaction_amount double, "
                                 "closing_balance double, transaction_ts timestamp, _ingested_at timestamp")


def test_a_merge_rewrites_only_the_ranges_it_changes(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(storage, "KEYS_PER_RANGE", 100)
    wh, table = Warehouse(spark, scratch_dir), "current_transactions"

    def refresh(run_id):
        path, detail = PL.refresh_current(wh, table, DAY1, run_id, full=False)
        wh.commit(run_id, "current", DAY1.run_ts, DAY1.stamp, table, path, detail)
        return wh.stored_table(table).folders

    checkpoint_dir(spark)
    wh.append_history("transaction_history", _transactions_history(spark, range(1000), dt.datetime(2025, 7, 1, tzinfo=UTC)))
    before = refresh("first")
    assert 8 <= len(before) <= 12
    later = dt.datetime(2025, 7, 2, tzinfo=UTC)
    wh.append_history("transaction_history", _transactions_history(spark, [505, 5000], later))
    after = refresh("second")
    changed = {n for n in after if after[n] != before.get(n)}
    assert len(changed) == 2 and len(set(after) - set(before)) == 1
    assert refresh("third") == after  # nothing new has landed
    rows = wh.read_current(table).select("transaction_id", "updated_at").collect()
    assert sorted(r[0] for r in rows) == [*range(1000), 5000]
    assert {r[0] for r in rows if r[1] == later.replace(tzinfo=None)} == {505, 5000}


def test_files_of_current_state_cover_narrow_customer_ranges(spark, scratch_dir):
    wh, table = Warehouse(spark, scratch_dir), "current_transactions"
    wh.append_history("transaction_history", _transactions_history(spark, range(1000), DAY1.run_ts))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path, _ = PL.refresh_current(wh, table, DAY1, "run", full=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.min("customer_id"), F.max("customer_id")).collect()
    ends = sorted((r[1], r[2]) for r in files)
    assert len(ends) > 4 and all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))


def test_a_profile_write_that_stops_leaves_the_old_one_readable(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    PL.initial_build(spark, wh, extracts(spark, CUSTOMERS, ENROLLMENTS, INTERACTIONS, TRANSACTIONS), DAY1).collect()
    before = wh.read_profile().count()
    wh.write_profile(wh.read_profile().limit(0), "stopped")  # written, but its run never committed it
    assert Warehouse(spark, scratch_dir).read_profile().count() == before > 0


def test_marks_can_ignore_future_dated_rows(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    landed = dt.datetime(2025, 7, 1, 2, tzinfo=UTC)
    rows = _transactions_history(spark, [1, 2], landed).withColumn(
        "transaction_ts", F.when(F.col("transaction_id") == 1, F.timestamp_seconds(F.lit(2_600_000_000))).otherwise(F.col("transaction_ts")))
    wh.append_history("transaction_history", rows)
    delivery = {"transaction_extract": extracts(spark, CUSTOMERS, ENROLLMENTS, INTERACTIONS, TRANSACTIONS)["transaction_extract"]}
    history = wh.read_history("transaction_history")
    assert L.event_mark(history, "transaction_history", DAY1).year == 2052
    careful = replace(DAY1, skip_future_events=True)
    assert L.event_mark(history, "transaction_history", careful) == landed
    PL.land_layer(wh, delivery, careful, "run")
    assert wh.read_history("transaction_history").count() > 2
    assert L.event_mark(history.limit(0), "transaction_history", careful) == DAY1.empty_mark_ts


def test_refreshed_profile_equals_a_rebuilt_one(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    PL.initial_build(spark, wh, extracts(spark, CUSTOMERS[:2], ENROLLMENTS, INTERACTIONS, TRANSACTIONS), DAY1)
    # Months later customer 3 is new, a transaction has moved from 1 to 2, and the others have
    # left the trailing windows.
    later = RunConfig(report_date=dt.date(2025, 10, 8), run_ts=dt.datetime(2025, 10, 8, 12, tzinfo=UTC))
    new = ("3", "cy", "lim", "cy@example.com", None, "x", "1999-01-01", "2025-10-01")
    moved = ("20", "2", "-20", "80.50", "2025-07-09 11:00:00.5", "1001")
    PL.daily_run(spark, wh, extracts(spark, [*CUSTOMERS[:2], new], ENROLLMENTS, INTERACTIONS, [moved]), later)
    refreshed = wh.read_profile()
    rows = {r.customer_id: r for r in refreshed.collect()}
    assert [(rows[i].total_transactions, rows[i].txns_last_90d, rows[i].tenure_days) for i in (1, 2, 3)] == [
        (1, 0, 2107), (1, 0, 1709), (0, 0, 7)]
    PL.full_refresh(spark, wh, later)
    assert profile_changes(refreshed, wh.read_profile()).count() == 0 and wh.read_profile().count() == 3
    assert profile_changes(refreshed.where("customer_id < 3"), refreshed).collect() == [(3, "added", None)]


def test_profile_is_the_same_whether_few_or_many_customers_changed(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir)
    PL.initial_build(spark, wh, extracts(spark, CUSTOMERS[:2], ENROLLMENTS, INTERACTIONS, TRANSACTIONS), DAY1)
    current = [wh.read_current(t) for t in ("current_customers", "current_enrollments", "current_transactions", "current_interactions")]
    touched = spark.createDataFrame([(1,)], "customer_id bigint")
    for few in (10, 0):
        monkeypatch.setattr(P, "FEW_KEYS", few)
        refreshed = P.refreshed_profile(wh.read_profile(), touched, *current, DAY1)
        assert refreshed.count() == 2 and profile_changes(wh.read_profile(), refreshed).count() == 0


def test_merging_few_changes_does_not_shuffle_the_table(spark):
    current = spark.range(1000).selectExpr("id AS k", "'old' AS v")
    changes = spark.createDataFrame([(2, "new"), (5000, "new")], "k bigint, v string").checkpoint()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        merged = L.upsert_by_key(current, sent_if_few(changes), "k")
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert merged.where("v = 'new'").count() == 2 and merged.count() == 1001
