"""The audit log: one row per run file, never two.

A run's audit row carries its file name (the row id), launch and commit times
in the feed's zone, load flags, row count, and the feed's metadata overlaid
on the built-in fields. Appends skip file names already present, so a
replayed run adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.feed import BUILTIN_FIELDS, BUILTIN_FLAG_FIELDS, RESERVED_FIELDS
from lakeload.functions.paths import is_data_path, path_parts
from lakeload.functions.times import audit_time_column
from lakeload.operators.tables import BatchTable

AUDIT_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("counter", T.LongType()),
    T.StructField("load_date_time", T.TimestampNTZType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
    T.StructField("is_incremental", T.StringType()),
    T.StructField("is_batch", T.StringType()),
    T.StructField("is_real_time", T.StringType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("extra", T.MapType(T.StringType(), T.StringType())),
])
AUDIT_COLUMNS = AUDIT_SCHEMA.fieldNames()


def metadata_map(entries: Column) -> Column:
    """Map of a list of (name, value) entries, the later entry winning for repeated names."""
    empty = F.create_map().cast("map<string,string>")
    return F.aggregate(
        F.filter(F.coalesce(entries, F.array().cast("array<struct<name:string,value:string>>")),
                 lambda e: e["name"].isNotNull()),
        empty,
        lambda acc, e: F.map_concat(
            F.map_filter(acc, lambda k, v: k != e["name"]), F.create_map(e["name"], e["value"])
        ),
    )


def metadata_overlay(settings: DataFrame) -> DataFrame:
    """One row per feed and metadata name: the last value, and whether it names a built-in field."""
    m = settings.select("feed", F.explode(metadata_map(F.col("metadata"))).alias("name", "value"))
    return m.select("feed", "name", "value",
                    F.col("name").isin(*BUILTIN_FIELDS).alias("overrides_builtin"))


def audit_rows(runs: DataFrame) -> DataFrame:
    """Audit rows for finished runs.

    ``runs``: feed, counter, filename, row_count, start_ts, end_ts (zoneless,
    in the feed's zone), incremental (boolean) and metadata (list of name,
    value). Metadata overrides the flags and sensor fields; file name and
    times are reserved; other names go to ``extra``.
    """
    meta = metadata_map(F.col("metadata"))
    builtin = {
        "is_incremental": F.when(F.coalesce(F.col("incremental"), F.lit(False)), F.lit("Yes"))
        .otherwise(F.lit("No")),
        "is_batch": F.lit("Yes"),
        "is_real_time": F.lit("No"),
        "sensor_name": F.lit(""),
        "sensor_id": F.lit(""),
    }
    fields = {col: F.coalesce(F.try_element_at(F.col("_meta"), F.lit(name)), builtin[col])
              for name, col in BUILTIN_FLAG_FIELDS.items()}
    known = list(BUILTIN_FLAG_FIELDS) + list(RESERVED_FIELDS)
    return runs.withColumn("_meta", meta).select(
        "filename", F.trim("feed").alias("feed"), F.col("counter").cast("bigint").alias("counter"),
        F.col("start_ts").cast("timestamp_ntz").alias("load_date_time"),
        F.col("start_ts").cast("timestamp_ntz").alias("start_date"),
        F.col("end_ts").cast("timestamp_ntz").alias("end_date"),
        *[fields[c].alias(c) for c in ("is_incremental", "is_batch", "is_real_time", "sensor_name", "sensor_id")],
        F.col("row_count").cast("bigint").alias("row_count"),
        F.map_filter(F.col("_meta"), lambda k, v: ~k.isin(*known)).alias("extra"),
    )


def _flag(c: Column) -> Column:
    t = F.lower(F.trim(c))
    return F.when(t == "yes", True).when(t == "no", False)


def audit_clean(raw: DataFrame) -> DataFrame:
    """Raw audit rows (all text, IST times) to one typed row per data-path file name.

    Exact repeats collapse; among differing rows of one file name the one with
    the latest end_date (nulls last), then latest load_date_time, wins.
    """
    parts = path_parts(F.col("filename"))
    typed = raw.where(is_data_path(F.col("filename"))).select(
        "filename",
        parts["folder"].alias("folder"),
        parts["table_name"].alias("table_name"),
        parts["counter"].alias("counter"),
        audit_time_column(F.col("load_date_time")).alias("load_date_time"),
        audit_time_column(F.col("start_date")).alias("start_date"),
        audit_time_column(F.col("end_date")).alias("end_date"),
        _flag(F.col("is_incremental")).alias("is_incremental"),
        _flag(F.col("is_batch")).alias("is_batch"),
        _flag(F.col("is_real_time")).alias("is_real_time"),
    )
    order = F.struct(
        F.col("end_date").isNotNull().alias("a"), F.col("end_date").alias("b"),
        F.col("load_date_time").isNotNull().alias("c"), F.col("load_date_time").alias("d"),
        F.col("start_date").alias("e"), F.col("is_incremental").alias("f"),
        F.col("is_batch").alias("g"), F.col("is_real_time").alias("h"),
    )
    best = typed.groupBy("filename").agg(F.max_by(F.struct(*typed.columns), order).alias("r"))
    return best.select(
        "r.filename", "r.folder", "r.table_name", "r.counter", "r.start_date", "r.end_date",
        "r.is_incremental", "r.is_batch", "r.is_real_time",
    )


def legacy_audit(raw: DataFrame) -> DataFrame:
    """Raw audit rows in the audit table's schema, one per file name (any file name)."""
    parts = path_parts(F.col("filename"))
    typed = raw.select(
        "filename", F.lit(None).cast("string").alias("feed"), parts["counter"].alias("counter"),
        audit_time_column(F.col("load_date_time")).alias("load_date_time"),
        audit_time_column(F.col("start_date")).alias("start_date"),
        audit_time_column(F.col("end_date")).alias("end_date"),
        "is_incremental", "is_batch", "is_real_time", "sensor_name", "sensor_id",
        F.lit(None).cast("bigint").alias("row_count"),
        metadata_map(F.col("extra")).alias("extra"),
    )
    order = F.struct(F.col("end_date").isNotNull(), F.col("end_date"), F.col("load_date_time"),
                     F.col("is_incremental"), F.col("sensor_name"), F.col("sensor_id"))
    best = typed.groupBy("filename").agg(F.max_by(F.struct(*typed.columns), order).alias("r"))
    return best.select("r.*")


# Up to this many new file names are pushed to the scan of existing audit rows.
PUSHED_NAMES = 10_000


class AuditLog:
    """The audit table: append-only, one row per file name."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, AUDIT_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def append(self, rows: DataFrame) -> int:
        """Appends the rows whose file name is not present yet; returns how many were added."""
        new = rows.select(*AUDIT_COLUMNS).dropDuplicates(["filename"]).cache()
        existing = self.read().select("filename")
        names = [r[0] for r in new.select("filename").limit(PUSHED_NAMES + 1).collect()]
        if len(names) <= PUSHED_NAMES:
            # a run's few file names reach the scan as an IN filter, so old batches are pruned
            existing = existing.where(F.col("filename").isin(*names))
        fresh = new.join(existing, "filename", "left_anti").cache()
        try:
            n = fresh.count()
            if n:
                self.table.append(fresh)
            return n
        finally:
            fresh.unpersist()
            new.unpersist()

    def set_aside(self, filenames: DataFrame, aside: BatchTable) -> None:
        """Moves the rows of the given (distinct) file names to another table."""
        gone = self.read().join(filenames, "filename", "left_semi")
        aside.append(gone.join(aside.read().select("filename", "end_date"), ["filename", "end_date"], "left_anti"))
        self.table.compact(lambda rows: rows.join(filenames, "filename", "left_anti"))

    def has(self, filename: str) -> bool:
        return bool(self.read().where(F.col("filename") == filename).limit(1).count())
