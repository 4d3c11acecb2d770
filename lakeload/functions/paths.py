"""Lake paths: building run and sidecar paths, and parsing data paths.

A run's data path is ``{root}{folder}yyyy.MM.dd/HH/{TABLE}-{counter}``, with
the date and hour of the run's launch time in the feed's zone. The sidecar
path is ``{root}schemas/{folder}{TABLE}``.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Kolkata"

# root (scheme://authority/), folder (the text between root and date, with its
# trailing slash, as in the feed's output_folder), date, hour, table, counter
DATA_PATH_RE = (
    r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/]*/)(.*?)"
    r"([0-9]{4}\.[0-9]{2}\.[0-9]{2})/([0-9]{2})/([^/]+)-([0-9]+)$"
)


def local_time(run_ts: dt.datetime, zone: str = DEFAULT_ZONE) -> dt.datetime:
    """Wall-clock time in ``zone`` of a zoneless UTC time."""
    return run_ts.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def run_path(root: str, folder: str, table: str, counter: int, run_ts: dt.datetime,
             zone: str = DEFAULT_ZONE) -> str:
    """Data path of a run launched at ``run_ts`` (UTC)."""
    stamp = local_time(run_ts, zone).strftime("%Y.%m.%d/%H/")
    return f"{root}{folder}{stamp}{table}-{counter}"


def schema_path(root: str, folder: str, table: str) -> str:
    """Sidecar path of a feed's schema."""
    return f"{root}schemas/{folder}{table}"


def is_data_path(path: Column) -> Column:
    return path.rlike(DATA_PATH_RE)


def path_parts(path: Column) -> dict[str, Column]:
    """Columns parsed from a data path; NULL where the path is not one."""
    ok = is_data_path(path)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(path, DATA_PATH_RE, i))

    return {
        "root": part(1),
        "folder": part(2),
        "run_date": F.to_date(part(3), "yyyy.MM.dd"),
        "run_hour": part(4).cast("int"),
        "table_name": part(5),
        "counter": part(6).cast("bigint"),
    }


def with_path_parts(df, path_col: str = "file_path", keep=("folder", "run_date", "run_hour",
                                                         "table_name", "counter")):
    """Adds the parsed parts of ``path_col`` as columns."""
    parts = path_parts(F.col(path_col))
    return df.select("*", *[parts[k].alias(k) for k in keep])
