"""Lazily built current-state tables and profile over one folder of history tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerview.config import RunConfig
from ledgerview.operators import current_state as CS
from ledgerview.operators import profile as P
from ledgerview.session import ensure_utc, prepare_reads, prepare_writes
from ledgerview.sources.storage import new_location
from ledgerview.sources.tables import read_table


class BankState:
    """History tables read from ``root`` and everything derived from them.

    Current-state tables are written once, on first use, as Parquet tables in the
    session's shared folder (the role the stored
    current-state tables play in a pipeline run), so the jobs that read them
    do not each recompute the latest-version aggregation.
    """

    def __init__(self, spark: SparkSession, root: str | None, cfg: RunConfig | None = None,
                 tables: dict[str, DataFrame] | None = None, stored: dict[str, DataFrame] | None = None):
        ensure_utc(spark)
        prepare_reads(spark)
        self.spark = spark
        self.root = root
        self.cfg = cfg or RunConfig()
        self._tables = dict(tables or {})
        self._stored_tables = dict(stored or {})

    @classmethod
    def from_warehouse(cls, spark: SparkSession, wh, cfg: RunConfig | None = None) -> "BankState":
        """State backed by a warehouse's stored tables: history, the live
        current-state versions and the written profile are read, not rebuilt."""
        from ledgerview.schemas import PROFILE_COLUMNS

        history = {t: wh.read_history(t) for t in
                   ("customer_snapshots", "enrollment_history", "interaction_history", "transaction_history")}
        stored = {t: wh.read_current(t) for t in
                  ("current_customers", "current_enrollments", "current_interactions", "current_transactions")}
        stored = {k: v for k, v in stored.items() if v is not None}
        profile = wh.read_profile()
        if profile is not None:
            stored["customer_profile"] = profile.select(*[c for c, _ in PROFILE_COLUMNS])
        return cls(spark, None, cfg, tables=history, stored=stored)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    @property
    def customer_snapshots(self) -> DataFrame:
        return self.table("customer_snapshots")

    @property
    def enrollment_history(self) -> DataFrame:
        return self.table("enrollment_history")

    @property
    def interaction_history(self) -> DataFrame:
        return self.table("interaction_history")

    @property
    def transaction_history(self) -> DataFrame:
        return self.table("transaction_history")

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet, so that each job scans only the columns it needs."""
        prepare_writes(self.spark)
        path = new_location(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def _stored_by_customer(self, name: str, history: DataFrame) -> DataFrame:
        """Current events stored so that those of a customer lie together. Each task then sums
        up most of a customer's events before anything is shuffled."""
        return self._stored(name, CS.build_current(name, history, self.cfg).repartitionByRange(*CS.FILE_ORDER[name]))

    @cached_property
    def current_customers(self) -> DataFrame:
        if "current_customers" in self._stored_tables:
            return self._stored_tables["current_customers"]
        return self._stored("current_customers", CS.current_customers(self.customer_snapshots))

    @cached_property
    def current_enrollments(self) -> DataFrame:
        if "current_enrollments" in self._stored_tables:
            return self._stored_tables["current_enrollments"]
        return self._stored("current_enrollments", CS.current_enrollments(self.enrollment_history))

    @cached_property
    def current_interactions(self) -> DataFrame:
        if "current_interactions" in self._stored_tables:
            return self._stored_tables["current_interactions"]
        return self._stored_by_customer("current_interactions", self.interaction_history)

    @cached_property
    def current_transactions(self) -> DataFrame:
        if "current_transactions" in self._stored_tables:
            return self._stored_tables["current_transactions"]
        return self._stored_by_customer("current_transactions", self.transaction_history)

    @property
    def non_future_transactions(self) -> DataFrame:
        return CS.exclude_future(self.current_transactions, "is_transaction_in_future")

    @property
    def non_future_interactions(self) -> DataFrame:
        return CS.exclude_future(self.current_interactions, "is_interaction_in_future")

    @cached_property
    def profile_base(self) -> DataFrame:
        return P.profile_base(
            self.current_customers, self.current_enrollments, self.current_transactions,
            self.current_interactions, self.cfg,
        )

    @cached_property
    def profile(self) -> DataFrame:
        if "customer_profile" in self._stored_tables:
            return self._stored_tables["customer_profile"]
        return P.customer_profile(
            self.current_customers, self.current_enrollments, self.current_transactions,
            self.current_interactions, self.cfg,
        )
