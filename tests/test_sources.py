"""Delimited extract reads and clustered storage layout. Rows are made up for the tests."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from ledgerview.plans.state import BankState
from ledgerview.sources import extracts as EX
from ledgerview.sources.storage import write_clustered


def test_pipe_delimited_extract_keeps_text_and_quarantines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "interactions.psv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("interaction_id|customer_id|interaction_type|interaction_date\n")
        f.write("1|10| chat |2025-07-01\n")
        f.write("2|unknown|Call|2025-07-02\n")
        f.write("3|11||yesterday\n")
        f.write("|12|Email|2025-07-03\n")
    raw = EX.read_delimited_extract(spark, path, "interaction_extract")
    parsed = EX.parse_extract(raw, "interaction_extract")
    valid = EX.valid_rows(parsed, "interaction_extract").collect()
    assert [(r["interaction_id"], r["interaction_type"]) for r in valid] == [(1, " chat ")]
    bad = sorted(((r["record_id"] or ""), r["bad_column"], r["bad_value"] or "")
                 for r in EX.quarantine_rows(parsed, "interaction_extract").collect())
    assert bad == [("", "interaction_id", ""), ("2", "customer_id", "unknown"), ("3", "interaction_date", "yesterday")]


def test_fields_belong_to_the_column_that_their_file_names(spark, scratch_dir):
    files = {
        "a b.psv": 'interaction_id|customer_id|interaction_type|interaction_date\n1|10|"a|""b""\\ \nc"|2025-07-01\n2|10\n',
        "b.psv": "\ufeffCHANNEL|interaction_date|Customer_ID| interaction_id |interaction_type\nweb|2025-07-02|11|3| chat \n",
        "c.psv": "interaction_id|interaction_date\n4|2025-07-03\n",
        "empty.psv": "",
    }
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    parsed = EX.parse_extract(EX.read_delimited_extract(spark, scratch_dir, "interaction_extract"), "interaction_extract")
    rows = EX.valid_rows(parsed, "interaction_extract").orderBy("interaction_id").collect()
    assert [(r.interaction_id, r.customer_id, r.interaction_type, r.interaction_date.day, r.CHANNEL) for r in rows] == [
        (1, 10, 'a|"b"\\ \nc', 1, None), (3, 11, " chat ", 2, "web"), (4, None, None, 3, None)]
    bad = EX.quarantine_rows(parsed, "interaction_extract").collect()
    assert [(r.bad_column, r.bad_value) for r in bad] == [("_ragged_line", "2|10")]
    with open(os.path.join(scratch_dir, "d.psv"), "w") as f:
        f.write("customer_id|interaction_date\n4|2025-07-03\n")
    with pytest.raises(ValueError, match="interaction_id"):
        EX.read_delimited_extract(spark, scratch_dir, "interaction_extract")


def test_only_a_transaction_id_identifies_a_transaction(spark):
    raw = spark.createDataFrame([(None, "1", "5", "5", "2025-07-01 10:00:00", "7"), ("9", "1", "5", "5", "2025-07-01 10:00:00", " ")],
                                "product_id string, customer_id string, transaction_amount string, closing_balance string, "
                                "transaction_date string, transaction_id string")
    parsed = EX.parse_extract(raw, "transaction_extract")
    assert [r.transaction_id for r in EX.valid_rows(parsed, "transaction_extract").collect()] == [7]
    assert [tuple(r) for r in EX.quarantine_rows(parsed, "transaction_extract").collect()] == [
        ("transaction_extract", " ", "transaction_id", " ")]


def test_clustered_files_are_sorted_with_narrow_key_ranges(spark, scratch_dir):
    df = spark.range(5000).selectExpr("(id * 7919) % 997 AS customer_id", "date_add(DATE'2025-01-01', CAST(id % 90 AS INT)) AS d", "id")
    path = os.path.join(scratch_dir, "clustered")
    write_clustered(df, path, ["customer_id", "d"], partitions=8)
    ranges = []
    for f in sorted(glob.glob(os.path.join(path, "*.parquet"))):
        rows = pq.read_table(f).to_pylist()
        if not rows:
            continue
        keys = [(r["customer_id"], r["d"]) for r in rows]
        assert keys == sorted(keys)
        ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(path).count() == 5000


def test_written_profile_reads_back_per_segment_with_its_contract(spark, scratch_dir):
    from ledgerview.operators.quality import schema_problems
    from ledgerview.plans import jobs
    from ledgerview.schemas import PROFILE_COLUMNS
    from ledgerview.sources.storage import write_partitioned
    from tests.conftest import data_dir

    profile = jobs.state(spark, data_dir("sf0.01")).profile
    path = os.path.join(scratch_dir, "profile")
    write_partitioned(profile, path, "customer_segment")
    back = spark.read.parquet(path)
    assert schema_problems(back, PROFILE_COLUMNS) == []
    one = back.where("customer_segment = 'Churned'").select(*[c for c, _ in PROFILE_COLUMNS])
    want = profile.where("customer_segment = 'Churned'")
    assert sorted(map(str, one.collect())) == sorted(map(str, want.collect()))
    meta = pq.ParquetFile(glob.glob(os.path.join(path, "customer_segment=Churned", "*.parquet"))[0]).schema_arrow
    assert str(meta.field("_loaded_at").type).startswith("timestamp[us")


def test_scan_splits_fit_a_sort_unless_the_session_sets_them(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        spark.conf.unset(name)
        BankState(spark, None)
        assert spark.conf.get(name) == "32m"
        spark.conf.set(name, "64m")
        BankState(spark, None)
        assert spark.conf.get(name) == "64m"
    finally:
        spark.conf.set(name, before)
