"""Boundary cases of each rule, on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerview.config import UTC, RunConfig
from ledgerview.operators import current_state as CS
from ledgerview.operators import profile as P
from ledgerview.operators import quality as Q
from ledgerview.operators import reports as REP
from ledgerview.operators import rollups as R
from ledgerview.operators.dedup import latest_per_key
from ledgerview.operators.scoring import quantile_scores
from ledgerview.functions.parsing import parse_value

CFG = RunConfig(report_date=dt.date(2025, 7, 1), run_ts=dt.datetime(2025, 7, 10, 12, tzinfo=UTC))
D = dt.date


def TS(*parts) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_names(spark):
    df = spark.createDataFrame([(" mary-jane ", "DE LA CRUZ"), (None, None), ("ñoño", None)],
                               "first_name string, last_name string")
    rows = CS.clean_names(df).collect()
    assert rows[0]["full_name"] == "Mary-jane De La Cruz"
    assert rows[1]["full_name"] == "" and rows[1]["first_name"] is None
    assert rows[2]["full_name"] == "Ñoño"


def test_emails(spark):
    df = one_col(spark, [" A.B@Example.COM ", "a@b.c", "no-at-sign", "", None, "x@y.co\n", "ü@mail.com"]).withColumnRenamed("v", "email")
    rows = CS.clean_emails(df).collect()
    assert (rows[0]["email"], rows[0]["is_email_invalid"]) == ("a.b@example.com", False)
    for r in rows[1:]:
        assert r["email"] is None and r["is_email_invalid"] is True


def test_phones(spark):
    df = one_col(spark, ["0917-123-4567", "+63 917 123 4567", "9171234567", "abc", None, "   ", ""]).withColumnRenamed("v", "mobile")
    rows = CS.clean_phones(df).collect()
    got = [(r["mobile_e164"], r["missing_phone_number_flag"]) for r in rows]
    assert got == [("+639171234567", False), ("+639171234567", False), (None, False), (None, False),
                   (None, True), (None, True), (None, True)]


def test_gender(spark):
    df = one_col(spark, [" m ", "female", "x", None, "MALE", "F "]).withColumnRenamed("v", "gender")
    assert [r["gender"] for r in CS.clean_gender(df).collect()] == ["Male", "Female", "Unknown", "Unknown", "Male", "Female"]


def _history_txns(spark, rows):
    return spark.createDataFrame(rows, "transaction_id bigint, product_id bigint, customer_id bigint, "
                                       "transaction_amount double, closing_balance double, transaction_ts timestamp, "
                                       "_ingested_at timestamp")


def test_direction_and_future_flag(spark):
    t = TS(2025, 7, 10, 12)
    rows = [(1, 1, 1, 0.0, 0.0, t, t), (2, 1, 1, -5.0, 0.0, t + dt.timedelta(microseconds=1), t),
            (3, 1, 1, None, 0.0, None, t)]
    cur = {r["transaction_id"]: r for r in CS.current_transactions(_history_txns(spark, rows), CFG).collect()}
    assert cur[1]["transaction_direction"] == "Credit" and cur[1]["is_transaction_in_future"] is False
    assert cur[2]["transaction_direction"] == "Debit" and cur[2]["is_transaction_in_future"] is True
    assert cur[3]["transaction_direction"] == "Debit" and cur[3]["is_transaction_in_future"] is None
    kept = CS.non_future_transactions(CS.current_transactions(_history_txns(spark, rows), CFG))
    assert [r["transaction_id"] for r in kept.collect()] == [1]


def test_latest_per_key_tie_rule(spark):
    t = TS(2025, 7, 1)
    # Same stamp: the row greater in the remaining columns wins, NULL lowest.
    rows = [(1, 10, None, 5.0, 1.0, t, t), (1, 10, 7, 5.0, 1.0, t, t), (1, 9, 99, 5.0, 1.0, t, t),
            (2, 1, 1, 1.0, 1.0, t, t), (2, 1, 1, 2.0, 1.0, t, t - dt.timedelta(days=1))]
    got = {r["transaction_id"]: r for r in latest_per_key(_history_txns(spark, rows), "transaction_id").collect()}
    assert (got[1]["product_id"], got[1]["customer_id"]) == (10, 7)
    assert got[2]["transaction_amount"] == 1.0


def test_product_holdings_two_savings(spark):
    df = spark.createDataFrame([(1, 1, "Savings", D(2020, 1, 1), 100.0), (2, 1, "Savings", D(2021, 1, 1), 100.0),
                                (3, 2, "Credit Card", D(2022, 1, 1), None), (4, 3, None, None, 5.0)],
                               "product_id bigint, customer_id bigint, product_type string, enrollment_date date, credit_limit double")
    got = {r["customer_id"]: r for r in R.product_holdings(df).collect()}
    r = got[1]
    assert (r["total_products"], r["total_credit_limit"], r["is_multi_product"]) == (2, 0.0, False)
    assert r["product_types_held"] == ["Savings"]
    assert got[2]["total_credit_limit"] is None and got[2]["max_credit_limit"] is None and got[2]["has_credit_card"]
    assert got[3]["product_types_held"] == [] and got[3]["total_products"] == 1


def _current_txns(spark, rows):
    hist = _history_txns(spark, rows)
    return CS.non_future_transactions(CS.current_transactions(hist, CFG))


def test_transaction_flows_amounts(spark):
    t = TS(2025, 5, 1)
    rows = [(i, 1, 1, a, 0.0, t, t) for i, a in enumerate([100.0, -40.0, 0.0, None])]
    r = R.transaction_flows(_current_txns(spark, rows)).collect()[0]
    assert (r["total_transactions"], r["credit_transactions"], r["debit_transactions"]) == (4, 2, 2)
    assert (r["total_transaction_value"], r["total_inflow"], r["total_outflow"]) == (140.0, 100.0, 40.0)
    assert r["avg_transaction_value"] == pytest.approx(140 / 3) and r["max_transaction_value"] == 100.0


@pytest.mark.parametrize("window,expected", [(90, 2), (30, 1)])
def test_transaction_recency_window(spark, window, expected):
    dates = [TS(2025, 4, 1, 10), TS(2025, 4, 2, 10), TS(2025, 7, 5, 10)]
    rows = [(i, 1, 1, 10.0, 0.0, d, d) for i, d in enumerate(dates)]
    cfg = RunConfig(report_date=CFG.report_date, active_window_days=window)
    r = R.transaction_recency(_current_txns(spark, rows), cfg).collect()[0]
    assert r["txns_last_90d"] == expected and r["days_since_last_transaction"] == -4


def test_latest_balance_tie_on_time(spark):
    t = TS(2025, 6, 1)
    rows = [(1, 1, 1, 5.0, 10.0, t, t), (2, 2, 1, 5.0, 20.0, t, t)]
    assert R.latest_balance(_current_txns(spark, rows)).collect()[0]["current_balance"] == 20.0


@pytest.mark.parametrize("n,expected", [(7, [1, 1, 2, 2, 3, 4, 5]), (3, [1, 2, 3]), (1, [1]), (10, [1, 1, 2, 2, 3, 3, 4, 4, 5, 5])])
def test_distributed_quintiles(spark, n, expected):
    df = spark.createDataFrame([(i, 0) for i in range(n, 0, -1)], "customer_id bigint, v int")
    scores = quantile_scores(df, {"s": [F.col("v").asc()]}).orderBy("customer_id").collect()
    assert [r["s"] for r in scores] == expected


def test_quintiles_match_ntile_on_ties(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 0, 1, 2, 2, 3])) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "customer_id bigint, v int")
    ours = {r["customer_id"]: r["s"] for r in quantile_scores(df, {"s": [F.col("v").asc_nulls_first()]}).collect()}
    df.createOrReplaceTempView("q")
    ref = {r[0]: r[1] for r in spark.sql(
        "select customer_id, ntile(5) over (order by v asc nulls first, customer_id) from q").collect()}
    assert ours == ref


def test_age_bands(spark):
    r = CFG.report_date
    births = [dt.date(r.year - a, r.month, r.day) if a is not None else None for a in [-1, 17, 18, 25, 26, 65, 66, None]]
    df = spark.createDataFrame([(b,) for b in births], "date_of_birth date")
    age = P.age_years(F.col("date_of_birth"), CFG)
    got = [x["b"] for x in df.select(P.age_band(age).alias("b")).collect()]
    assert got == ["Under 18", "Under 18", "18-25", "18-25", "26-35", "51-65", "65+", "Unknown"]


def test_lifecycle_and_activity_defaults(spark):
    df = spark.createDataFrame([(d,) for d in [90, 91, 180, 181, 365, 366, -3]], "d int")
    got = [r["s"] for r in df.select(P.lifecycle_stage(F.col("d"), CFG).alias("s")).collect()]
    assert got == ["Active", "At Risk", "At Risk", "Hibernate", "Hibernate", "Churned", "Active"]
    none = spark.createDataFrame([(None, None, None, None)], "a int, b int, c date, d date")
    r = none.select(P.days_since_last_activity(F.col("a"), F.col("b"), CFG).alias("x"),
                    P.last_activity_date(F.col("c"), F.col("d"), CFG).alias("y")).collect()[0]
    assert (r["x"], r["y"]) == (99999, dt.date(1900, 1, 1))


def test_credit_utilisation(spark):
    df = spark.createDataFrame([(300.0, 200.0), (5.0, 0.0), (1_000_000.0, 1.0), (1.0, None), (None, 10.0)], "o double, l double")
    got = [r["u"] for r in df.select(P.credit_utilisation(F.col("o"), F.col("l")).alias("u")).collect()]
    assert [None if g is None else float(g) for g in got] == [1.5, None, None, None, None]


def test_segments(spark):
    rows = [(True, "Active", 100000.0, True, False, 1), (True, "Active", 50000.0, True, False, 1),
            (True, "Active", 49999.75, True, False, 1), (True, "Active", 0.0, False, False, 0),
            (False, "Churned", 0.0, False, False, 0), (True, "Active", 0.0, False, False, 1),
            (False, "At Risk", 200000.0, True, True, 2)]
    df = spark.createDataFrame(rows, "a boolean, s string, v double, c boolean, sv boolean, p bigint")
    seg = P.customer_segment(F.col("a"), F.col("s"), F.col("v"), F.col("c"), F.col("sv"), F.col("p"), CFG)
    assert [r["g"] for r in df.select(seg.alias("g")).collect()] == [
        "Private Customer", "Priority Customer", "Mainstream Credit", "Prospect", "Churned", "Other", "At Risk"]


def test_channel_preference_ties(spark):
    df = spark.createDataFrame([("A", 2, 2, 2), ("B", 1, 2, 2), ("C", 0, 0, 0)],
                               "customer_segment string, email_interactions bigint, chat_interactions bigint, call_interactions bigint")
    got = {r["customer_segment"]: r for r in REP.channel_preference(df).collect()}
    assert got["A"]["preferred_channel"] == "Email" and got["B"]["preferred_channel"] == "Chat"
    assert got["C"]["preferred_channel"] == "Email" and got["C"]["pct_email"] is None
    assert got["A"]["pct_email"] == 33.3


def test_at_risk_bounds(spark):
    df = spark.createDataFrame([(i, d) for i, d in enumerate([59, 60, 90, 91])],
                               "customer_id bigint, days_since_last_activity int").select(
        "*", F.lit(True).alias("is_active_customer"), F.lit("n").alias("full_name"), F.lit("e").alias("email"),
        F.lit("m").alias("mobile"), F.lit("s").alias("customer_segment"), F.current_date().alias("last_activity_date"),
        F.lit(1.0).alias("total_transaction_value"), F.lit(0.0).alias("total_credit_limit"), F.lit(3).alias("rfm_total_score"))
    assert sorted(r["days_since_last_activity"] for r in REP.at_risk_early_warning(df).collect()) == [60, 90]


def test_quality_summary_on_empty_profile(spark):
    empty = spark.createDataFrame([], "is_email_invalid boolean, missing_phone_number_flag boolean")
    r = REP.data_quality_summary(empty).collect()[0]
    assert (r["total_customers"], r["invalid_email_count"], r["pct_invalid_email"], r["pct_missing_phone"]) == (0, 0, None, None)


def test_thresholds_grading(spark):
    df = spark.range(5001).select((F.col("id") < 5001).alias("bad"), (F.col("id") < 1).alias("one"),
                                  F.lit(False).alias("none"))
    rules = [Q.ThresholdRule("zero", F.col("none")), Q.ThresholdRule("one", F.col("one")),
             Q.ThresholdRule("many", F.col("bad")), Q.ThresholdRule("many_error", F.col("bad"), severity="error")]
    got = {r["rule"]: r["status"] for r in Q.check_thresholds(df, rules).collect()}
    assert got == {"zero": "pass", "one": "warn", "many": "warn", "many_error": "error"}


def test_orphan_transactions(spark):
    t = TS(2025, 5, 1)
    txns = _current_txns(spark, [(1, 10, 99, 1.0, 0.0, t, t), (2, None, 1, 1.0, 0.0, t, t), (3, 20, 1, 1.0, 0.0, t, t)])
    customers = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    enrollments = spark.createDataFrame([(10, 1), (20, 2)], "product_id bigint, customer_id bigint")
    got = sorted(r["transaction_id"] for r in Q.check_orphan_transactions(txns, customers, enrollments).collect())
    assert got == [1, 2]


def test_schema_contract_blocks_mismatch(spark):
    df = spark.createDataFrame([(1, 1.5)], "customer_id bigint, tenure_years double")
    problems = {(r["column_name"], r["problem"]) for r in Q.check_schema_contract(df, [("customer_id", "bigint"), ("tenure_years", "decimal(6,2)"), ("x", "int")]).collect()}
    assert problems == {("tenure_years", "type"), ("x", "missing")}
    with pytest.raises(Q.SchemaContractError):
        Q.enforce_schema_contract(df, [("customer_id", "bigint")])


@pytest.mark.parametrize("text,typ,expected", [
    (" 12 ", "bigint", 12), ("9223372036854775808", "bigint", None), ("TX1", "bigint", None),
    ("1,000", "double", None), ("-2.5e3", "double", -2500.0), ("12 PHP", "double", None),
    ("2025-02-30", "date", None), ("2025-7-1", "date", None), ("2025-07-01", "date", dt.date(2025, 7, 1)),
    ("2025-07-01T10:00:00+08:00", "timestamp", None), ("2025/07/01 10:00:00", "timestamp", None),
    ("2025-07-01 10:00:00.1234567", "timestamp", None),
])
def test_strict_parsing(spark, text, typ, expected):
    got = one_col(spark, [text]).select(parse_value(F.col("v"), typ).alias("x")).collect()[0]["x"]
    assert got == expected


def test_rollup_defaults_for_absent_customers_and_missing_values(spark):
    t = TS(2025, 5, 1)
    customers = CS.current_customers(spark.createDataFrame(
        [(i, "a", "b", None, None, None, None, None, D(2025, 7, 1), t) for i in (1, 2, 3)],
        "customer_id bigint, first_name string, last_name string, email string, mobile string, gender string, "
        "date_of_birth date, signup_date date, snapshot_date date, _ingested_at timestamp"))
    # 1 has savings only, 2 a card and a transaction without an amount, 3 nothing at all.
    accounts = spark.createDataFrame(
        [(1, 1, "Savings", None, None), (2, 2, "Credit Card", None, 50.0)],
        "product_id bigint, customer_id bigint, product_type string, enrollment_date date, credit_limit double")
    txns = CS.current_transactions(_history_txns(spark, [(1, 2, 2, None, 9.0, t, t)]), CFG)
    contacts = spark.createDataFrame([], "interaction_id bigint, customer_id bigint, interaction_type string, "
                                         "interaction_date date, is_interaction_in_future boolean")
    got = {r.customer_id: r for r in P.profile_base(customers, accounts, txns, contacts, CFG).collect()}
    assert [(got[i].total_credit_limit, got[i].max_credit_limit) for i in (1, 2, 3)] == [(0, 0), (50, 50), (0, 0)]
    assert [got[i].total_transaction_value for i in (1, 2, 3)] == [0, 0, 0]
    assert [got[i].total_transactions for i in (1, 2, 3)] == [0, 1, 0]
    assert (got[2].avg_transaction_value, got[2].current_balance, got[3].has_savings) == (None, 9.0, False)
    # What left the account is unknown, so its ratio to the limit is too.
    assert got[2].total_outflow == 0 and got[2].credit_utilisation_ratio is None


def test_mean_tenure_is_rounded_once(spark):
    rows = spark.createDataFrame([("A", x) for x in ("1.00", "1.00", "1.01")] + [("B", "1.00"), ("B", "1.01"), ("C", None)], "customer_segment string, t string")
    profile = rows.select("customer_segment", F.col("t").cast("decimal(6,2)").alias("tenure_years"), *[
        F.lit(1).alias(c) for c in ("total_transaction_value", "total_credit_limit", "rfm_total_score")], *[
        F.lit(True).alias(c) for c in ("has_credit_card", "has_savings")])
    got = {r.customer_segment: r.avg_tenure_years for r in REP.segment_overview(profile).collect()}
    assert got == {"A": 1.0, "B": 1.01, "C": None}


def test_checks_find_planted_faults(spark):
    rows = [(1, 2, -1.0, True, 91, "Private Customer", "Active"), (2, -1, None, False, 100, "Mainstream Saver", "At Risk"),
            (3, 0, 0.0, True, 90, "Churned", "Active"), (4, None, 5.0, False, 400, "Churned", "Churned"),
            (5, 1, 1.0, None, None, None, None)]
    profile = spark.createDataFrame(rows, "customer_id bigint, total_products bigint, total_credit_limit double, is_active_customer boolean, "
                                          "days_since_last_activity int, customer_segment string, lifecycle_stage string")
    assert sorted((r.customer_id, r.column_name, r.value) for r in Q.profile_range_checks(profile).collect()) == [
        (1, "total_credit_limit", -1.0), (2, "total_products", -1.0)]
    assert [r.customer_id for r in Q.check_active_flag(profile, 90).collect()] == [1]
    assert sorted(r.customer_id for r in Q.check_segment_lifecycle(profile).collect()) == [2, 3]
