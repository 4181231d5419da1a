"""Analyses of landed history: snapshot changes, customer versions, late and
future-dated events, transactions booked to another customer's account, and figures that
have changed since they were reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.config import RunConfig
from ledgerview.operators import current_state as CS
from ledgerview.operators.joins import filter_by_keys
from ledgerview.operators.profile import profile_base

SNAPSHOT_VALUES = ["first_name", "last_name", "email", "mobile", "gender", "date_of_birth", "signup_date"]


def snapshot_sequence(snapshots: DataFrame) -> DataFrame:
    """``snapshot_date, seq, prev_date, next_date`` for each distinct snapshot date.

    One row per landing day, so it is small by construction (days, not rows);
    its size is still checked before it is broadcast.
    """
    dates = snapshots.select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")
    return dates.select(
        "snapshot_date",
        F.row_number().over(w).alias("seq"),
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lead("snapshot_date").over(w).alias("next_date"),
    )


def customer_snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Customers added, removed or changed between consecutive snapshots.

    Each snapshot's distinct value rows are paired with the next snapshot by
    grouping on the row itself (grouping treats NULL as equal to NULL), so
    set comparison needs no join and no collected lists.
    """
    rows = snapshots.select("snapshot_date", "customer_id", *SNAPSHOT_VALUES).distinct()
    seq = snapshot_sequence(snapshots)
    tagged = rows.join(seq, "snapshot_date")
    later = tagged.where(F.col("prev_date").isNotNull()).select(
        F.col("snapshot_date").alias("compared_date"), "customer_id", *SNAPSHOT_VALUES,
        F.lit(1).alias("in_later"), F.lit(0).alias("in_earlier"),
    )
    earlier = tagged.where(F.col("next_date").isNotNull()).select(
        F.col("next_date").alias("compared_date"), "customer_id", *SNAPSHOT_VALUES,
        F.lit(0).alias("in_later"), F.lit(1).alias("in_earlier"),
    )
    per_row = later.unionByName(earlier).groupBy("compared_date", "customer_id", *SNAPSHOT_VALUES).agg(
        F.max("in_later").alias("l"), F.max("in_earlier").alias("e")
    )
    per_customer = per_row.groupBy("compared_date", "customer_id").agg(
        F.max("l").alias("in_later"), F.max("e").alias("in_earlier"),
        F.min(F.col("l") + F.col("e")).alias("min_both"),
    )
    change = (
        F.when(F.col("in_earlier") == 0, F.lit("added"))
        .when(F.col("in_later") == 0, F.lit("removed"))
        .when(F.col("min_both") < 2, F.lit("changed"))
    )
    return per_customer.select(
        F.col("compared_date").alias("snapshot_date"), "customer_id", change.alias("change")
    ).where(F.col("change").isNotNull())


def customer_versions(snapshots: DataFrame) -> DataFrame:
    """Type-2 history: each distinct version with the run of snapshot days it was valid.

    A version appears at most once per snapshot day, so the window per version
    is bounded by the number of days, whatever the table size.
    """
    seq = snapshot_sequence(snapshots)
    version = ["customer_id", *SNAPSHOT_VALUES]
    seen = snapshots.select(*version, "snapshot_date").distinct().join(seq.select("snapshot_date", "seq"), "snapshot_date")
    island = F.col("seq") - F.row_number().over(Window.partitionBy(*version).orderBy("seq"))
    runs = seen.withColumn("_island", island).groupBy(*version, "_island").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("seq").alias("_last_seq")
    )
    after = seq.select((F.col("seq") - 1).alias("_last_seq"), F.col("snapshot_date").alias("valid_to"))
    return runs.join(after, "_last_seq", "left").select(
        *version, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def late_arrivals(history: DataFrame, late_days: int = 2) -> DataFrame:
    """Per landing day: late rows, the greatest lateness and the earliest event date.

    The first load (the table's earliest stamp) took everything older, so it
    is not counted.
    """
    first = history.agg(F.unix_micros(F.min("_ingested_at")).alias("m")).first()["m"]
    ingest_date = F.to_date("_ingested_at")
    event_date = F.to_date("transaction_ts")
    lateness = F.datediff(ingest_date, event_date)
    if first is None:
        return history.limit(0).select(
            ingest_date.alias("ingest_date"), F.lit(0).cast("bigint").alias("late_rows"),
            lateness.alias("max_lateness_days"), event_date.alias("earliest_event_date"))
    rows = history.where(
        (F.col("_ingested_at") > F.timestamp_micros(F.lit(first)))
        & F.col("transaction_ts").isNotNull() & (lateness >= late_days)
    )
    return rows.groupBy(ingest_date.alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(lateness).alias("max_lateness_days"),
        F.min(event_date).alias("earliest_event_date"),
    )


def future_dated_events(transactions: DataFrame, interactions: DataFrame, run_date) -> DataFrame:
    """Current transactions and contacts dated after the run time, and how far ahead."""
    t = transactions.where(F.col("is_transaction_in_future")).select(
        F.lit("transaction").alias("source"), F.col("transaction_id").alias("id"), "customer_id",
        F.col("transaction_date").alias("event_date"),
    )
    i = interactions.where(F.col("is_interaction_in_future")).select(
        F.lit("interaction").alias("source"), F.col("interaction_id").alias("id"), "customer_id",
        F.col("interaction_date").alias("event_date"),
    )
    both = t.unionByName(i)
    return both.withColumn("days_ahead", F.datediff(F.col("event_date"), F.lit(run_date)))


def product_owner_mismatch(transactions: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Transactions on an existing account owned by a different customer.

    Distinct (account, customer) pairs are checked against owners first, so an
    account carrying a large share of all transactions is reduced map-side
    before any join; the transactions are then filtered by the bad pairs.
    """
    pairs = transactions.where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        "product_id", "customer_id").distinct()
    owners = enrollments.where(F.col("customer_id").isNotNull()).select(
        "product_id", F.col("customer_id").alias("owner_id"))
    bad = pairs.join(owners, "product_id").where(F.col("owner_id") != F.col("customer_id"))
    hits = filter_by_keys(transactions, bad, ["product_id", "customer_id"], how="inner", keep=["owner_id"])
    return hits.select("transaction_id", "customer_id", "product_id", "owner_id")


def figures_at(customers: DataFrame, enrollments: DataFrame, interactions: DataFrame, transactions: DataFrame,
               cfg: RunConfig) -> DataFrame:
    """Each customer's ``value`` and ``segment`` at the report date, from the versions of
    accounts, contacts and transactions in these history rows. Accounts without a date count."""
    on = F.lit(cfg.report_date)
    base = profile_base(
        customers,
        CS.current_enrollments(enrollments).where(F.col("enrollment_date").isNull() | (F.col("enrollment_date") <= on)),
        CS.current_transactions(transactions, cfg).where(F.col("transaction_date") <= on),
        CS.current_interactions(interactions, cfg).where(F.col("interaction_date") <= on), cfg)
    return base.select("customer_id", F.col("total_transaction_value").alias("value"), F.col("customer_segment").alias("segment"))


def restated_customers(customers: DataFrame, enrollments: DataFrame, interactions: DataFrame, transactions: DataFrame,
                       cfg: RunConfig, reported_at: dt.datetime) -> DataFrame:
    """Customers whose value or segment at the report date is no longer what it was when it was
    reported, since rows arrived late or were corrected: both figures of both times."""
    histories = (enrollments, interactions, transactions)
    known_then = [h.where(F.col("_ingested_at") <= CS.ts_literal(reported_at)) for h in histories]
    then = figures_at(customers, *known_then, cfg).select(
        "customer_id", F.col("value").alias("reported_value"), F.col("segment").alias("reported_segment"))
    now = figures_at(customers, *histories, cfg).select(
        "customer_id", F.col("value").alias("restated_value"), F.col("segment").alias("restated_segment"))
    changed = (F.abs(F.col("reported_value") - F.col("restated_value")) >= 0.005) | (F.col("reported_segment") != F.col("restated_segment"))
    return then.join(now, "customer_id").where(changed).select(
        "customer_id", "reported_value", "restated_value", "reported_segment", "restated_segment")


def landing_run_summary(history: DataFrame, table: str, key: str) -> DataFrame:
    """What each landing run brought to one history table: ``table_name, ingested_at,
    landed_rows``, and how many of its keys were new, changed or unchanged.

    A key counts as changed if its values differ from those that the run before landed for it,
    NULL equal to NULL. Of several versions in one run the greatest counts, compared in column
    order. Versions are combined before the shuffle, so a key is followed over runs, not rows.
    """
    values = [F.col(c) for c in history.columns if c not in (key, "_ingested_at", "snapshot_date")]
    landed = history.groupBy("_ingested_at", key).agg(F.count("*").alias("rows"), F.max(F.struct(*values)).alias("version"))
    runs = Window.partitionBy(key).orderBy("_ingested_at")
    compared = landed.select(
        "_ingested_at", "rows", (F.row_number().over(runs) == 1).alias("new"),
        F.col("version").eqNullSafe(F.lag("version").over(runs)).alias("same"))
    return compared.groupBy(F.lit(table).alias("table_name"), F.col("_ingested_at").alias("ingested_at")).agg(
        F.sum("rows").alias("landed_rows"), F.count_if("new").alias("new_keys"),
        F.count_if(~F.col("new") & ~F.col("same")).alias("changed_keys"),
        F.count_if(~F.col("new") & F.col("same")).alias("unchanged_keys"))
