"""Run parameters shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

UTC = dt.timezone.utc


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one pipeline run.

    Three clocks are kept apart: event time drives landing marks, ``run_ts``
    drives merging and future-dated flags, and ``report_date`` drives every
    recency metric of the profile. The last two default to now.
    """

    report_date: dt.date = field(default_factory=lambda: dt.datetime.now(UTC).date())
    run_ts: dt.datetime = field(default_factory=lambda: dt.datetime.now(UTC))
    # Stamp written on landed rows; defaults to run_ts. A resumed run stamps
    # with its own clock while flags keep the original run_ts.
    ingest_ts: dt.datetime | None = None
    active_window_days: int = 90
    hibernate_window_days: int = 180
    churn_window_days: int = 365
    private_min_value: float = 100000.0
    priority_min_value: float = 50000.0
    # Placeholders for a customer with no activity at all.
    no_activity_days: int = 99999
    no_activity_date: dt.date = dt.date(1900, 1, 1)
    # Low-water mark used when a history table is still empty.
    empty_mark_ts: dt.datetime = dt.datetime(1900, 1, 1, tzinfo=UTC)

    # High-water marks ignore history rows dated after their own landing.
    skip_future_events: bool = False

    @property
    def run_date(self) -> dt.date:
        return self.run_ts.astimezone(UTC).date()

    @property
    def stamp(self) -> dt.datetime:
        return self.ingest_ts or self.run_ts

    @property
    def window_start(self) -> dt.date:
        """First day of the trailing activity window (inclusive)."""
        return self.report_date - dt.timedelta(days=self.active_window_days)

    def with_report_date(self, report_date: dt.date) -> "RunConfig":
        return replace(self, report_date=report_date)


def epoch_micros(ts: dt.datetime) -> int:
    """Microseconds since the epoch of an aware (or UTC-naive) datetime."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    delta = ts.astimezone(UTC) - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
