"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expiration date of a version that is still current.
OPEN_DATE = dt.date(9999, 12, 31)

# Time zone in which the site's scheduler defines its logical dates.
SCHEDULER_TZ = "Asia/Shanghai"


def as_date(value: str | dt.date) -> dt.date:
    """Accept an ISO string or a date and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value: str | dt.date) -> Column:
    """A DATE literal; built from text so no time zone is involved."""
    return F.lit(as_date(value).isoformat()).cast("date")


def days_before(value: str | dt.date, n: int) -> dt.date:
    return as_date(value) - dt.timedelta(days=n)


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall clock of an instant as TIMESTAMP_NTZ.

    Built from the instant's microseconds since the epoch, so the session
    time zone never enters the computation.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def local_date(ts: Column | str, tz: str = SCHEDULER_TZ) -> Column:
    """Calendar date of an instant (TIMESTAMP) in the time zone ``tz``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))
    return F.to_date(local)
