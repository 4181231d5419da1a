"""Property tests: distributed quintiles equal ``ntile``; merging new history into
current state equals rebuilding it. Inputs are generated rows, not real data."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerview.config import UTC, RunConfig
from ledgerview.operators.current_state import build_current
from ledgerview.operators.scoring import quantile_scores
from ledgerview.plans.pipeline import merge_current
from ledgerview.schemas import HISTORY_COLUMNS, struct_of

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=3)), min_size=1, max_size=60))
def test_distributed_quintiles_equal_ntile(spark, values):
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "customer_id bigint, v int")
    ours = {r["customer_id"]: r["s"] for r in quantile_scores(df, {"s": [F.col("v").asc_nulls_first()]}).collect()}
    df.createOrReplaceTempView("gen")
    ref = {r[0]: r[1] for r in spark.sql(
        "SELECT customer_id, ntile(5) OVER (ORDER BY v ASC NULLS FIRST, customer_id) FROM gen").collect()}
    assert ours == ref


_version = st.tuples(
    st.integers(min_value=1, max_value=12),                       # transaction_id
    st.one_of(st.none(), st.integers(min_value=1, max_value=3)),  # customer_id
    st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 2.5])),      # amount
    st.integers(min_value=0, max_value=4),                        # landing day
)


@SETTINGS
@given(st.lists(_version, min_size=1, max_size=40), st.integers(min_value=0, max_value=4))
def test_incremental_merge_equals_rebuild(spark, versions, cutoff):
    base = dt.datetime(2025, 7, 1, 2, tzinfo=UTC)
    rows = [(tid, 7, cust, amt, 1.0, base, base + dt.timedelta(days=day)) for tid, cust, amt, day in versions]
    history = spark.createDataFrame(rows, struct_of(HISTORY_COLUMNS["transaction_history"]))
    cfg = RunConfig(report_date=dt.date(2025, 7, 1), run_ts=dt.datetime(2025, 7, 10, 12, tzinfo=UTC))
    prior = build_current("current_transactions", history.where(
        F.col("_ingested_at") < F.lit(base + dt.timedelta(days=cutoff))), cfg)
    merged = merge_current(history, prior, "current_transactions", cfg)
    rebuilt = build_current("current_transactions", history, cfg)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, rebuilt.collect()), key=str)
    again = merge_current(history, merged, "current_transactions", cfg)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
