"""Zone and date helpers."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeload.functions.paths import DEFAULT_ZONE, local_time

CURSOR_FORMAT = "MM/dd/yyyy"
AUDIT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def utc_of_local(day: dt.date, zone: str = DEFAULT_ZONE) -> dt.datetime:
    """Zoneless UTC time of local midnight starting ``day`` in ``zone``."""
    local = dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone))
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


def window_bounds(from_date: dt.date, run_ts: dt.datetime, zone: str = DEFAULT_ZONE):
    """UTC bounds [lower, upper) of the window from ``from_date`` through the run's local day."""
    run_day = local_time(run_ts, zone).date()
    return utc_of_local(from_date, zone), utc_of_local(run_day + dt.timedelta(days=1), zone)


def ntz_literal(value: dt.datetime) -> Column:
    """A zoneless timestamp literal (independent of the session zone)."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def parse_cursor_date(text: str | None) -> dt.date | None:
    """A date cursor written as MM/dd/yyyy, or None when unreadable."""
    if text is None:
        return None
    try:
        return dt.datetime.strptime(text.strip(), "%m/%d/%Y").date() if len(text.strip()) == 10 else None
    except ValueError:
        return None


def cursor_date_column(c: Column) -> Column:
    """Date parsed from MM/dd/yyyy text; NULL when null or unreadable."""
    t = F.trim(c)
    return F.when(
        t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
        F.try_to_timestamp(t, F.lit(CURSOR_FORMAT)).cast("date"),
    )


def audit_time_column(c: Column) -> Column:
    """Zoneless timestamp parsed from audit text ``yyyy-MM-dd HH:mm:ss``; NULL when unreadable."""
    t = F.trim(c)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(t, F.lit(AUDIT_TIME_FORMAT)),
    ).cast("timestamp_ntz")
