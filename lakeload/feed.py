"""Feed settings: the typed view of one configured source table, and validation.

Settings arrive as a table with one row per feed (the config store's
entities). Validation is a set of column expressions, so the same rules check
one feed before its run and every feed at once in a report.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.paths import DEFAULT_ZONE, run_path, schema_path
from lakeload.functions.times import cursor_date_column, parse_cursor_date

TABLE_TYPES = ("append", "update")
NAME_RE = r"^[A-Za-z0-9_]+$"

# Audit field names a feed's metadata may carry, and the audit columns they fill.
BUILTIN_FLAG_FIELDS = {
    "IsIncremental": "is_incremental",
    "IsBatch": "is_batch",
    "IsRealTime": "is_real_time",
    "SensorName": "sensor_name",
    "SensorID": "sensor_id",
}
# Metadata names that may never replace the run's own values.
RESERVED_FIELDS = ("filename", "LoadDateTime", "StartDate", "EndDate")
BUILTIN_FIELDS = ("filename", "LoadDateTime", "IsIncremental", "IsBatch", "IsRealTime",
                  "SensorName", "SensorID", "StartDate", "EndDate")

MODES = ("offset", "keyless", "snapshot", "date", "key")


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def date_cursor(df: DataFrame | None = None) -> Column:
    """True for feeds whose ``url`` is non-empty after trimming (date-window feeds)."""
    return F.coalesce(F.trim(F.col("url")) != "", F.lit(False))


def problem_codes() -> dict[str, Column]:
    """Each validation code and the condition that raises it."""
    date_feed = date_cursor()
    return {
        "bad_table_type": ~F.coalesce(F.col("table_type").isin(*TABLE_TYPES), F.lit(False)),
        "null_key_column": F.col("key_column").isNull(),
        "root_slash": ~F.coalesce(F.col("root").endswith("/"), F.lit(False)),
        "folder_slash": ~F.coalesce(F.col("output_folder").endswith("/"), F.lit(False)),
        "bad_from_date": date_feed & cursor_date_column(F.col("from_date")).isNull(),
        "no_ts_column": date_feed & F.col("ts_column").isNull(),
        "bad_name": ~F.coalesce(
            F.col("table_schema").rlike(NAME_RE) & F.col("table_name").rlike(NAME_RE), F.lit(False)
        ),
        "padded_key": F.col("feed") != F.trim(F.col("feed")),
        "no_password": F.col("db_password").isNull(),
        "bad_counter": F.coalesce((F.col("counter") < 1) | (F.col("starting_point") < 0), F.lit(True)),
    }


# Codes that stop a feed's run; the others are reported but the run can go ahead
# (a padded key is trimmed, and credentials may come from elsewhere).
BLOCKING_CODES = ("bad_table_type", "append_null_key", "root_slash", "folder_slash",
                  "bad_from_date", "no_ts_column", "bad_name", "bad_counter")


def blocking_codes() -> dict[str, Column]:
    codes = problem_codes()
    out = {k: codes[k] for k in BLOCKING_CODES if k in codes}
    out["append_null_key"] = (F.col("table_type") == "append") & F.col("key_column").isNull()
    return {k: out[k] for k in BLOCKING_CODES}


def reasons_column(codes: dict[str, Column]) -> Column:
    """Sorted array of the codes whose condition holds."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in codes.items()])
    return F.array_sort(F.filter(arr, lambda x: x.isNotNull()))


def load_mode_column() -> Column:
    """How a feed is loaded: date window, snapshot, offset increment or whole keyless table."""
    return (
        F.when(date_cursor(), F.lit("date"))
        .when(F.col("table_type") == "update", F.lit("snapshot"))
        .when((F.col("table_type") == "append") & (F.col("key_column") != ""), F.lit("offset"))
        .when((F.col("table_type") == "append") & (F.col("key_column") == ""), F.lit("keyless"))
    )


@dataclasses.dataclass(frozen=True)
class Feed:
    """One feed's settings and saved position, as read before a run."""

    feed: str
    root: str
    output_folder: str
    table_schema: str
    table_name: str
    table_type: str
    key_column: str | None
    url: str | None
    from_date: str | None
    ts_column: str | None
    counter: int
    starting_point: int
    high_key: int | None
    running: bool | None
    metadata: tuple = ()
    zone: str = DEFAULT_ZONE

    @property
    def key(self) -> str:
        return self.feed.strip()

    @property
    def is_date_feed(self) -> bool:
        return bool(self.url and self.url.strip())

    @property
    def mode(self) -> str:
        if self.is_date_feed:
            return "date"
        if self.table_type == "update":
            return "snapshot"
        if self.table_type == "append" and self.key_column:
            return "offset"
        return "keyless"

    @property
    def cursor_date(self) -> dt.date | None:
        return parse_cursor_date(self.from_date)

    def data_path(self, counter: int, run_ts: dt.datetime) -> str:
        return run_path(self.root, self.output_folder, self.table_name, counter, run_ts, self.zone)

    @property
    def sidecar_path(self) -> str:
        return schema_path(self.root, self.output_folder, self.table_name)

    @classmethod
    def from_row(cls, row, zone: str = DEFAULT_ZONE) -> "Feed":
        d = row.asDict(recursive=True)
        meta = tuple((m["name"], m["value"]) for m in (d.get("metadata") or []))
        return cls(
            feed=d["feed"], root=d["root"], output_folder=d["output_folder"],
            table_schema=d["table_schema"], table_name=d["table_name"],
            table_type=d["table_type"], key_column=d.get("key_column"), url=d.get("url"),
            from_date=d.get("from_date"), ts_column=d.get("ts_column"),
            counter=int(d["counter"]), starting_point=int(d["starting_point"]),
            high_key=d.get("high_key"), running=d.get("running"), metadata=meta, zone=zone,
        )


class FeedRejected(ValueError):
    """The feed's settings do not allow a run."""

    def __init__(self, feed: str, reasons):
        super().__init__(f"feed {feed!r} rejected: {', '.join(reasons)}")
        self.feed = feed
        self.reasons = list(reasons)


def find_feed(settings: DataFrame, feed_key: str, zone: str = DEFAULT_ZONE):
    """The feed whose key equals ``feed_key`` after trimming, with its blocking reasons."""
    rows = (
        settings.where(F.trim(F.col("feed")) == feed_key.strip())
        .select("*", reasons_column(blocking_codes()).alias("_reasons"))
        .take(2)
    )
    if not rows:
        raise KeyError(f"no feed {feed_key!r}")
    if len(rows) > 1:
        raise ValueError(f"feed key {feed_key!r} is not unique after trimming")
    row = rows[0]
    return Feed.from_row(row, zone), list(row["_reasons"])
