"""End-to-end runs: initial build, daily incremental run, backfill, resume, full refresh.

Each run moves through committed layers (history, current state, profile,
checks) and records each commit in the warehouse journal. A run that stops
part-way is resumed by the next call: layers already committed are not
redone, so no customer snapshot lands twice for one day and current state
is never double-counted.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.config import UTC, RunConfig, epoch_micros
from ledgerview.operators import landing as L
from ledgerview.operators.current_state import CURRENT_RULES, FILE_ORDER, latest_rows
from ledgerview.operators.dedup import latest_per_key
from ledgerview.operators.joins import filter_by_keys, sent_if_few
from ledgerview.operators.profile import customer_profile, profile_changes, refreshed_profile
from ledgerview.operators.quality import enforce_schema_contract
from ledgerview.operators.quality_suite import quality_suite
from ledgerview.schemas import HISTORY_OF, PROFILE_COLUMNS
from ledgerview.session import checkpoint_dir, ensure_utc
from ledgerview.sources import extracts as EX
from ledgerview.sources.storage import Warehouse, range_width

HISTORY_TABLES = ["customer_snapshots", "enrollment_history", "interaction_history", "transaction_history"]
CURRENT_TABLES = list(CURRENT_RULES)


def new_run_id(cfg: RunConfig) -> str:
    return f"run-{cfg.run_ts.astimezone(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


# ----------------------------------------------------------------- layers
def land_layer(wh: Warehouse, extracts: dict[str, DataFrame], cfg: RunConfig, run_id: str,
               backfill_start: dict[str, object] | None = None) -> None:
    """Quarantine invalid rows and append each extract's batch to its history.

    An empty history takes every valid row (the first load is unfiltered);
    otherwise the high-water marks (or explicit backfill starts) decide. The journal keeps
    the marks.
    """
    starts = dict(backfill_start or {})
    marks = {}
    for extract, raw in extracts.items():
        parsed = EX.parse_extract(raw, extract)
        wh.append_quarantine(extract, EX.quarantine_rows(parsed, extract))
        table = HISTORY_OF[extract]
        valid = EX.valid_rows(parsed, extract)
        if not wh.has_history(table):
            batch = L.land_typed(valid, table, cfg)
        elif table == "customer_snapshots":
            batch = L.land_customer_snapshot(valid, wh.read_history(table), cfg)
        else:
            start = starts.get(table) or L.event_mark(wh.read_history(table), table, cfg)
            batch = L.land_from(valid, table, start, cfg)
            at = start if isinstance(start, dt.datetime) else dt.datetime.combine(start, dt.time(), UTC)
            marks[table] = epoch_micros(at)
        wh.append_history(table, batch)
    wh.commit(run_id, "history", cfg.run_ts, cfg.stamp, detail={"marks": marks})


def merge_current(history: DataFrame, current: DataFrame | None, table: str, cfg: RunConfig) -> DataFrame:
    """Current state after merging the history rows landed since its newest update.

    Only rows stamped after the table's latest ``updated_at`` are read; their
    latest version per key replaces the stored row. With no stored table the
    whole history is used.
    """
    _, key, rule = CURRENT_RULES[table]
    new_rows = L.read_new_rows(history, current)
    changes = rule(latest_per_key(new_rows, key), cfg)
    if current is None:
        return changes
    return L.upsert_by_key(current, changes, key)


def refresh_current(wh: Warehouse, table: str, cfg: RunConfig, run_id: str, full: bool) -> tuple[str, dict]:
    """Write a current-state table anew, or merge what has landed since its newest update. A
    merge reads and writes only the ranges that hold a changed key."""
    source, key, rule = CURRENT_RULES[table]
    history, stored = wh.read_history(source), wh.stored_table(table)
    if full or stored is None:
        width = range_width(history, key)
        return wh.write_current(table, latest_rows(table, history), key, FILE_ORDER[table], run_id, width, whole=True,
                                rule=lambda latest: rule(latest, cfg))
    mark = None if stored.newest_micros is None else L.from_micros(stored.newest_micros)
    changes = rule(latest_per_key(L.rows_after(history, mark), key), cfg).checkpoint()
    ranges = [r[0] for r in changes.select(F.expr(f"{key} div {stored.width}")).distinct().collect()]
    merged = L.upsert_by_key(wh.read_current(table, ranges), sent_if_few(changes), key)
    return wh.write_current(table, merged, key, FILE_ORDER[table], run_id, stored.width, whole=False)


def current_layer(wh: Warehouse, cfg: RunConfig, run_id: str, full: bool = False,
                  done: frozenset = frozenset()) -> None:
    """Bring each current-state table up to date whose commit isn't among ``done``."""
    checkpoint_dir(wh.spark)
    for table in CURRENT_TABLES:
        if ("current", table) not in done:
            path, detail = refresh_current(wh, table, cfg, run_id, full)
            wh.commit(run_id, "current", cfg.run_ts, cfg.stamp, table, path, detail)


def customers_touched(wh: Warehouse, commit: dict, cfg: RunConfig) -> DataFrame:
    """``customer_id`` of everyone whose part of the profile may differ from the one of
    ``commit``: owners of rows that landed since, of the versions that these replaced, and of
    events that the trailing windows have gained or lost."""
    found = []
    for table, (source, key, _) in CURRENT_RULES.items():
        before = wh.stored_table(table, commit["seq"])
        mark = None if before.newest_micros is None else L.from_micros(before.newest_micros)
        landed = L.rows_after(wh.read_history(source), mark).select(*{key, "customer_id"}).distinct().checkpoint()
        found.append(landed.select("customer_id"))
        if key != "customer_id":
            ranges = [r[0] for r in landed.select(F.expr(f"{key} div {before.width}")).distinct().collect()]
            found.append(filter_by_keys(wh.read_current(table, ranges, commit["seq"]), sent_if_few(landed), key).select("customer_id"))
    reported = cfg.with_report_date(dt.date.fromisoformat(json.loads(commit["detail"])["report_date"]))
    start, end = sorted([reported.window_start, cfg.window_start])
    if start < end:
        for table, day in (("current_transactions", "transaction_date"), ("current_interactions", "interaction_date")):
            found.append(wh.read_current(table).where((F.col(day) >= F.lit(start)) & (F.col(day) < F.lit(end))).select("customer_id"))
    return reduce(DataFrame.unionByName, found).dropna().distinct()


def profile_layer(wh: Warehouse, cfg: RunConfig, run_id: str) -> None:
    """Bring the profile up to date with current state; a schema mismatch stops the write. The
    profile before it stays readable until the new one is complete.

    Only customers who have changed are summed up anew, unless there is no profile yet or a
    current-state table has been rebuilt as a whole since.
    """
    current = [wh.read_current(t) for t in ("current_customers", "current_enrollments", "current_transactions", "current_interactions")]
    last = wh.profile_commit()
    if last is None or last["detail"] is None or any(
            r["step"] == "current" and r["seq"] > last["seq"] and json.loads(r["detail"])["whole"] for r in wh.journal_rows()):
        profile = customer_profile(*current, cfg)
    else:
        touched = customers_touched(wh, last, cfg).checkpoint()
        profile = refreshed_profile(wh.read_profile(), touched, *current, cfg)
    enforce_schema_contract(profile, PROFILE_COLUMNS)
    wh.commit(run_id, "profile", cfg.run_ts, cfg.stamp, path=wh.write_profile(profile, run_id),
              detail={"report_date": cfg.report_date.isoformat()})


def checks_layer(wh: Warehouse, cfg: RunConfig, run_id: str, layer: str) -> DataFrame:
    """Run the suite's checks of one layer over what is stored, keep the results
    under the run, and record the step. Failing checks are reported with their
    status; they do not stop the run (delivered data fails some by design)."""
    tables = {t: wh.read_history(t) for t in HISTORY_TABLES}
    if layer in ("current", "profile"):
        tables.update({t: wh.read_current(t) for t in CURRENT_TABLES})
    if layer == "profile":
        tables["customer_profile"] = wh.read_profile()
    suite = quality_suite(tables, cfg, layers=(layer,))
    path = f"{wh.quality_path(run_id)}/layer={layer}"
    suite.coalesce(1).write.mode("overwrite").parquet(path)
    wh.commit(run_id, f"checks:{layer}", cfg.run_ts, cfg.stamp)
    return wh.spark.read.parquet(path)


# ----------------------------------------------------------------- journal
def unfinished_run(wh: Warehouse) -> tuple[str, dt.datetime, frozenset] | None:
    """``(run_id, run_ts, committed (step, table) pairs)`` of the latest run that
    landed its history but did not finish, if any."""
    rows = wh.journal_rows()
    if not rows:
        return None
    last = rows[-1]["run_id"]
    done = frozenset((r["step"], r["table_name"]) for r in rows if r["run_id"] == last)
    if ("done", None) in done or ("history", None) not in done:
        return None
    micros = next(r["run_ts_micros"] for r in rows if r["run_id"] == last)
    return last, dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros), done


def finish_run(wh: Warehouse, cfg: RunConfig, run_id: str, done: frozenset = frozenset()) -> None:
    """Everything that follows a run's landing, except the steps already ``done``."""
    def checked(layer: str) -> None:
        if (f"checks:{layer}", None) not in done:
            checks_layer(wh, cfg, run_id, layer)

    checked("history")
    current_layer(wh, cfg, run_id, done=done)
    checked("current")
    if ("profile", None) not in done:
        profile_layer(wh, cfg, run_id)
    checked("profile")
    wh.commit(run_id, "done", cfg.run_ts, cfg.stamp)


def resume_run(spark: SparkSession, wh: Warehouse, cfg: RunConfig) -> bool:
    """Finish a run that stopped after landing, from its last committed step. Nothing is
    landed again, and its own run time still drives flags and the profile."""
    ensure_utc(spark)
    pending = unfinished_run(wh)
    if pending is None:
        return False
    run_id, run_ts, done = pending
    finish_run(wh, replace(cfg, run_ts=run_ts, ingest_ts=cfg.stamp), run_id, done)
    return True


# ----------------------------------------------------------------- counts
def table_counts(wh: Warehouse, names: list[str]) -> DataFrame:
    """``table_name, row_count`` of stored tables, read back from storage."""
    frames = []
    for n in names:
        if n in HISTORY_TABLES:
            df = wh.read_history(n)
        elif n in CURRENT_TABLES:
            df = wh.read_current(n)
        elif n == "customer_profile":
            df = wh.read_profile()
        elif n == "quarantine":
            df = wh.read_quarantine()
        else:
            raise ValueError(n)
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def landing_summary(wh: Warehouse) -> DataFrame:
    """What the latest run landed: ``table_name``, the ``mark`` it landed from (NULL for
    snapshots and first loads) and ``landed_rows``, one row per history table."""
    run = [r for r in wh.journal_rows() if r["step"] == "history"][-1]
    marks = json.loads(run["detail"])["marks"]
    stamp = F.timestamp_micros(F.lit(run["stamp_micros"]))
    return reduce(DataFrame.unionByName, [
        wh.read_landed(table).where(F.col("_ingested_at") == stamp).agg(F.count("*").alias("landed_rows")).select(
            F.lit(table).alias("table_name"), F.timestamp_micros(F.lit(marks.get(table)).cast("bigint")).alias("mark"), "landed_rows")
        for table in HISTORY_TABLES])


# ----------------------------------------------------------------- runs
def initial_build(spark: SparkSession, wh: Warehouse, extracts: dict[str, DataFrame], cfg: RunConfig) -> DataFrame:
    """First build from empty storage: land everything, build current state and
    the profile, run the checks."""
    ensure_utc(spark)
    run_id = new_run_id(cfg)
    land_layer(wh, extracts, cfg, run_id)
    checks_layer(wh, cfg, run_id, "history")
    current_layer(wh, cfg, run_id, full=True)
    checks_layer(wh, cfg, run_id, "current")
    profile_layer(wh, cfg, run_id)
    checks_layer(wh, cfg, run_id, "profile")
    wh.commit(run_id, "done", cfg.run_ts, cfg.stamp)
    return table_counts(wh, HISTORY_TABLES + CURRENT_TABLES + ["customer_profile", "quarantine"])


def daily_run(spark: SparkSession, wh: Warehouse, extracts: dict[str, DataFrame], cfg: RunConfig,
              backfill_start: dict[str, object] | None = None) -> DataFrame:
    """Land the day's extracts by high-water marks (or backfill starts), merge new
    history into current state, rebuild the profile and run the checks.

    If the previous run stopped after landing, it is finished first.
    """
    resume_run(spark, wh, cfg)
    run_id = new_run_id(cfg)
    land_layer(wh, extracts, cfg, run_id, backfill_start)
    finish_run(wh, cfg, run_id)
    return table_counts(wh, HISTORY_TABLES + CURRENT_TABLES + ["customer_profile"])


def backfill_run(spark: SparkSession, wh: Warehouse, extracts: dict[str, DataFrame], cfg: RunConfig,
                 start: dt.datetime) -> DataFrame:
    """A daily run whose event marks are replaced by ``start`` (a UTC time for
    transactions, its date for contacts and accounts). Customer snapshots keep
    the once-per-day rule; history is appended to, never changed."""
    starts = {
        "transaction_history": start,
        "interaction_history": start.astimezone(UTC).date(),
        "enrollment_history": start.astimezone(UTC).date(),
    }
    return daily_run(spark, wh, extracts, cfg, backfill_start=starts)


def full_refresh(spark: SparkSession, wh: Warehouse, cfg: RunConfig) -> DataFrame:
    """Rebuild every current-state table and the profile from history alone,
    replacing (not merging) earlier state. History is only read. The profile
    still passes its schema contract before it is written; the full suite runs
    with the next daily run (or call ``checks_layer``)."""
    ensure_utc(spark)
    for table in HISTORY_TABLES:
        wh.read_history(table)  # one that is missing stops the refresh here
    run_id = new_run_id(cfg)
    wh.commit(run_id, "start", cfg.run_ts, cfg.stamp)
    current_layer(wh, cfg, run_id, full=True)
    profile_layer(wh, cfg, run_id)
    wh.commit(run_id, "done", cfg.run_ts, cfg.stamp)
    return table_counts(wh, CURRENT_TABLES + ["customer_profile"])


def refresh_stored_profile(spark: SparkSession, wh: Warehouse, cfg: RunConfig) -> DataFrame:
    """Merge what has landed since the last run into current state and the stored profile, and
    list the customers who are new there or whose row has changed, with the columns."""
    ensure_utc(spark)
    before = wh.read_profile()
    run_id = new_run_id(cfg)
    wh.commit(run_id, "start", cfg.run_ts, cfg.stamp)
    current_layer(wh, cfg, run_id)
    profile_layer(wh, cfg, run_id)
    wh.commit(run_id, "done", cfg.run_ts, cfg.stamp)
    return profile_changes(before, wh.read_profile())
