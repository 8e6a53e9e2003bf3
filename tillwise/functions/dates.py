"""Date and period expressions shared by the sales and report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date | None


def _as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value)[:10])


def _as_timestamp(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if len(text) <= 10:
        d = dt.date.fromisoformat(text)
        return dt.datetime(d.year, d.month, d.day)
    return dt.datetime.fromisoformat(text)


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a date, datetime or ISO text."""
    return F.lit(_as_timestamp(value)).cast("timestamp_ntz")


def date_literal(value: DateLike) -> Column:
    return F.lit(_as_date(value)).cast("date")


def whole_days(ts: str | Column, start: DateLike, end: DateLike) -> Column:
    """Calendar dates of ``ts`` within [start, end], either bound optional.

    Written as a half-open timestamp range (``start <= ts < end + 1 day``) so that
    the predicate reaches the Parquet scan as a pushed filter; a sale at
    23:59:59.999999 on the end date is inside, midnight of the next day is not.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    s, e = _as_date(start), _as_date(end)
    if s is not None:
        cond = cond & (col >= ts_literal(s))
    if e is not None:
        cond = cond & (col < ts_literal(e + dt.timedelta(days=1)))
    return cond


def exact_times(ts: str | Column, start, end) -> Column:
    """``start <= ts <= end`` on exact timestamps; a date alone means its midnight."""
    col = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ts_literal(start))
    if end is not None:
        cond = cond & (col <= ts_literal(end))
    return cond


def week_label(d: str | Column) -> Column:
    """'YYYY-Www': Monday-first weeks of the calendar year, week 1 being the
    first with at least four days, earlier days in week 00 and late-December
    days that belong to next year's first week numbered 53."""
    col = F.col(d) if isinstance(d, str) else d
    w = F.weekofyear(col)
    m = F.month(col)
    week = (F.when((m == 1) & (w >= 52), F.lit(0))
            .when((m == 12) & (w == 1), F.lit(53))
            .otherwise(w))
    return F.concat(F.date_format(col, "yyyy"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))


def period_label(ts: str | Column, period: str) -> Column:
    """Label of a sale time for a trend: daily, weekly or monthly (other: daily)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    if period == "weekly":
        return week_label(F.to_date(col))
    if period == "monthly":
        return F.date_format(col, "yyyy-MM")
    return F.date_format(col, "yyyy-MM-dd")


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, independent of
    the session time zone (no shifts around daylight-saving changes)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            col.cast("timestamp_ntz"))
