"""Streaming jobs: exactly-once across restarts and results independent of
arrival order. Rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os


from ledgerview.config import UTC, RunConfig
from ledgerview.operators import activity as ACT
from ledgerview.operators import current_state as CS
from ledgerview.schemas import HISTORY_COLUMNS, struct_of
from ledgerview.streaming import jobs as ST

CFG = RunConfig(report_date=dt.date(2025, 7, 1), run_ts=dt.datetime(2025, 7, 10, 12, tzinfo=UTC))
EXTRACT_COLS = ["product_id", "customer_id", "transaction_amount", "closing_balance", "transaction_date", "transaction_id"]


def _write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _extract_schema():
    return ", ".join(f"{c} string" for c in EXTRACT_COLS)


def test_landing_stream_exactly_once_across_restart(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    batch1 = [("1", "1", "10.0", "10", "2025-07-01 10:00:00", "100"), ("1", "1", "N/A", "0", "2025-07-01 11:00:00", "101")]
    batch2 = [("1", "1", "5", "15", "2025-07-02 10:00:00", "102"), ("1", "1", "5", "15", "2025-07-02 10:00:00", "102")]
    batch3 = [("2", "2", "-1", "3", "2025/07/03 10:00:00", "103"), ("2", "2", "-1", "3", "2025-07-03 10:00:00", "104")]
    _write(spark, batch1, _extract_schema(), src, "part1")
    _write(spark, batch2, _extract_schema(), src, "part2")
    schema = spark.createDataFrame([], _extract_schema()).schema

    def run():
        stream = ST.stream_files(spark, src + "/*", schema, max_files_per_trigger=1)
        ST.land_extract_stream(stream, "transaction_extract", f"{out}/history", f"{out}/quarantine", f"{out}/checkpoint").awaitTermination()

    run()
    _write(spark, batch3, _extract_schema(), src, "part3")  # arrives after a stop
    run()
    landed = ST.landed_rows(spark, f"{out}/history")
    assert sorted(r["transaction_id"] for r in landed.collect()) == [100, 102, 102, 104]
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r["bad_column"], r["bad_value"]) for r in quarantined) == [
        ("transaction_amount", "N/A"), ("transaction_date", "2025/07/03 10:00:00")]


def test_replayed_batch_overwrites_itself(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    ST.write_batch(df, scratch_dir, 7)
    ST.write_batch(df, scratch_dir, 7)
    assert spark.read.parquet(scratch_dir).count() == 2


def _history_rows():
    t0 = dt.datetime(2025, 7, 1, 2, tzinfo=UTC)
    t1 = dt.datetime(2025, 7, 2, 2, tzinfo=UTC)
    ev = dt.datetime(2025, 6, 30, 9, tzinfo=UTC)
    late = [  # newest versions, arriving first
        (1, 10, 1, -50.0, 950.0, ev, t1), (2, 10, 1, 25.0, 975.0, ev + dt.timedelta(days=1), t1),
        (3, 11, 2, 7.0, 7.0, dt.datetime(2030, 1, 1, tzinfo=UTC), t1),
    ]
    early = [  # older versions of the same ids, arriving afterwards
        (1, 10, 1, 50.0, 1050.0, ev, t0), (2, 10, 1, 25.0, 975.0, ev - dt.timedelta(days=3), t0),
        (4, 11, None, 3.0, 3.0, ev, t0),
    ]
    return late, early


def test_current_state_and_flows_independent_of_arrival_order(spark, scratch_dir):
    late, early = _history_rows()
    schema = struct_of(HISTORY_COLUMNS["transaction_history"])
    src = os.path.join(scratch_dir, "src")
    _write(spark, late, schema, src, "a")
    _write(spark, early, schema, src, "b")
    stream = ST.stream_files(spark, src + "/*", schema, max_files_per_trigger=1)
    base = os.path.join(scratch_dir, "run")
    updater = ST.daily_flow_updater(spark, f"{base}/versions", f"{base}/daily", CFG)
    ST.track_latest_versions(stream, "transaction_id", f"{base}/versions", f"{base}/checkpoint",
                             on_batch=updater).awaitTermination()

    history = spark.createDataFrame(late + early, schema)
    expected = CS.current_transactions(history, CFG)
    got = ST.current_from_versions(spark, f"{base}/versions", CFG)
    assert sorted(got.collect()) == sorted(expected.collect())

    want = {r["transaction_date"]: r for r in ACT.daily_cash_flows(CS.non_future_transactions(expected)).collect()}
    flows = {r["transaction_date"]: r for r in ST.latest_daily_flows(spark, f"{base}/daily").collect()}
    assert set(flows) == set(want)
    for day, r in want.items():
        assert tuple(flows[day]) == tuple(r)


def test_customer_activity_stream(spark, scratch_dir):
    late, early = _history_rows()
    schema = struct_of(HISTORY_COLUMNS["transaction_history"])
    ix_schema = struct_of(HISTORY_COLUMNS["interaction_history"])
    src_t, src_i = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "i")
    _write(spark, late + early, schema, src_t, "a")
    stamp = dt.datetime(2025, 7, 2, tzinfo=UTC)
    _write(spark, [(9, 1, "Email", dt.date(2025, 7, 5), stamp), (10, 2, "Call", dt.date(2025, 8, 1), stamp),
                   (11, 3, "Chat", dt.date(2025, 7, 10), stamp)], ix_schema, src_i, "a")
    base = os.path.join(scratch_dir, "run")
    ST.track_customer_activity(ST.stream_files(spark, src_t + "/*", schema), ST.stream_files(spark, src_i + "/*", ix_schema),
                               CFG, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    got = {r["customer_id"]: (r["last_transaction_date"], r["last_interaction_date"])
           for r in ST.latest_customer_activity(spark, f"{base}/sink").collect()}
    assert got == {1: (dt.date(2025, 7, 1), dt.date(2025, 7, 5)), 3: (None, dt.date(2025, 7, 10))}


def _daily_stream(spark, scratch_dir, batches, on_batch=None, **options):
    schema = struct_of(HISTORY_COLUMNS["transaction_history"])
    src, base = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "run")
    for n, rows in enumerate(batches):
        _write(spark, rows, schema, src, f"part{n}")
        stream = ST.stream_files(spark, src + "/*", schema)
        updater = on_batch or ST.daily_flow_updater(spark, f"{base}/versions", f"{base}/daily", CFG)
        ST.track_latest_versions(stream, "transaction_id", f"{base}/versions", f"{base}/checkpoint",
                                 on_batch=updater, **options).awaitTermination()
    return base


def test_day_keeps_transactions_that_a_later_batch_leaves_alone(spark, scratch_dir):
    day, stamp = dt.datetime(2025, 6, 30, 9, tzinfo=UTC), dt.datetime(2025, 7, 1, 2, tzinfo=UTC)
    later = dt.timedelta(days=1)
    first = [(1, 10, 1, 5.0, 5.0, day, stamp), (2, 10, 2, 7.0, 12.0, day, stamp), (3, 10, 2, 1.0, 13.0, day + 5 * later, stamp)]
    second = [(1, 10, 1, 5.0, 5.0, day + later, stamp + later), (4, 11, 3, -2.0, 0.0, day, stamp + later)]
    base = _daily_stream(spark, scratch_dir, [first, second])
    got = sorted(tuple(r) for r in ST.latest_daily_flows(spark, f"{base}/daily").collect())
    assert got == [(dt.date(2025, 6, 30), 2, 7.0, 2.0, 2), (dt.date(2025, 7, 1), 1, 5.0, 0.0, 1), (dt.date(2025, 7, 5), 1, 1.0, 0.0, 1)]


def test_step_after_a_batch_reads_what_was_written(spark, scratch_dir):
    """Reading the streaming batch itself again would update its state once more."""
    late, _ = _history_rows()
    files = []
    _daily_stream(spark, scratch_dir, [late], on_batch=lambda changed, batch_id: files.extend(changed.inputFiles()))
    assert files and all("/versions/batch_id=0/" in f for f in files)


def test_state_lies_on_disk_in_partitions_that_follow_the_source(spark, scratch_dir, monkeypatch):
    late, early = _history_rows()
    _write(spark, late + early, struct_of(HISTORY_COLUMNS["transaction_history"]), scratch_dir, "sized")
    source = os.path.join(scratch_dir, "sized")
    assert ST.state_partitions_for(spark, source) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(ST, "STATE_PARTITION_BYTES", 300)
    n = ST.state_partitions_for(spark, source)
    assert n > spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    base = _daily_stream(spark, scratch_dir, [late], state_partitions=n)
    state = os.path.join(base, "checkpoint", "state", "0")
    assert len([d for d in os.listdir(state) if d.isdigit()]) == n
    assert any(f.endswith(".zip") for f in os.listdir(os.path.join(state, "0")))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
