"""Runs and reads lose nothing: stopped runs, unreadable history, ragged lines, rewritten
tables, tables of several part files."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerview.operators.components import connected_components
from ledgerview.operators.contacts import shared_contact_groups
from ledgerview.plans import jobs, pipeline
from ledgerview.sources import extracts
from ledgerview.sources.storage import Warehouse
from tests.conftest import data_dir


def test_lines_with_too_few_or_too_many_fields_are_quarantined(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines.csv")
    with open(path, "w") as f:
        f.write("interaction_id|customer_id|interaction_type|interaction_date\n1|2|call|2025-07-01\n2|3|call\n3|4|chat|2025-07-01|more\n")
    parsed = extracts.parse_extract(extracts.read_delimited_extract(spark, path, "interaction_extract"), "interaction_extract")
    assert [r.interaction_id for r in extracts.valid_rows(parsed, "interaction_extract").collect()] == [1]
    bad = extracts.quarantine_rows(parsed, "interaction_extract").collect()
    assert sorted((r.record_id, r.bad_value) for r in bad) == [("2", "2|3|call"), ("3", "3|4|chat|2025-07-01|more")]


def test_refresh_stops_before_writing_when_history_is_missing(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", history_root=f"{scratch_dir}/nowhere")
    with pytest.raises(AnalysisException):
        pipeline.full_refresh(spark, wh, jobs.DELIVERY_RUN)
    assert wh.journal_rows() == []


def test_a_table_rewritten_in_place_is_seen(spark, scratch_dir):
    root = f"{scratch_dir}/tables"
    for name in pipeline.HISTORY_TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    before = jobs.current_transactions(spark, root).count()
    few = spark.read.parquet(f"{data_dir('sf0.001')}/transaction_history.parquet").limit(5)
    few.write.mode("overwrite").parquet(f"{root}/transaction_history.parquet")
    assert jobs.current_transactions(spark, root).count() <= 5 < before


def test_streams_read_tables_of_several_part_files(spark, scratch_dir):
    root = f"{scratch_dir}/tables"
    for name in pipeline.HISTORY_TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    streamed = jobs.stream_current_transactions(spark, root)
    batch = jobs.current_transactions(spark, root)
    assert streamed.count() == batch.count() > 0


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 3000).select(F.col("id").alias("node"), (F.col("id") - 1).alias("other"))
    assert [tuple(r) for r in connected_components(links).groupBy("component").count().collect()] == [(0, 3000)]


def test_contact_groups_by_hand(spark):
    rows = [(1, "a@x.com", None), (2, "a@x.com", "+639"), (3, None, "+639"), (4, "b@x.com", None), (5, None, None)]
    customers = spark.createDataFrame(rows, "customer_id long, email string, mobile_e164 string")
    assert sorted(tuple(r) for r in shared_contact_groups(customers).collect()) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
