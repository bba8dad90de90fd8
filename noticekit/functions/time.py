"""UTC date and instant helpers.

Jobs run with the session time zone set to UTC (see ``noticekit.session``), so
``to_date`` of a timestamp is its UTC date.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_utc(ts: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ``yyyy-MM-dd HH:mm:ss`` text."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def ts_lit(ts: datetime | str) -> Column:
    return F.lit(as_utc(ts)).cast("timestamp")


def utc_midnight(ts: datetime | str) -> datetime:
    t = as_utc(ts)
    return datetime.combine(t.date(), time(0, 0), tzinfo=timezone.utc)


def day_range(first: date | str, last: date | str) -> list[date]:
    if isinstance(first, str):
        first = date.fromisoformat(first)
    if isinstance(last, str):
        last = date.fromisoformat(last)
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def hourly_instants(first: date | str, last: date | str, hours: Sequence[int]) -> list[datetime]:
    return [datetime.combine(d, time(h, 0), tzinfo=timezone.utc)
            for d in day_range(first, last) for h in hours]


def daily_instants(first: date | str, last: date | str, hour: int) -> list[datetime]:
    return hourly_instants(first, last, [hour])


def expand_instants(df: DataFrame, instants: Sequence[datetime], applies: Callable[[Column], Column],
                    column: str = "run_at") -> DataFrame:
    """Pair each row with the run instants at which ``applies(instant)`` holds.

    With one instant this is a plain filter on literals, which Catalyst pushes into the
    Parquet scan. With several, each row is expanded only over the instants that apply
    to it (a bounded explode, never a cross join with all instants).
    """
    instants = [as_utc(t) for t in instants]
    if not instants:
        raise ValueError("at least one run instant is required")
    if len(instants) == 1:
        t = ts_lit(instants[0])
        return df.where(applies(t)).withColumn(column, t)
    all_at = F.array(*[ts_lit(t) for t in sorted(set(instants))])
    return df.withColumn(column, F.explode(F.filter(all_at, applies)))
