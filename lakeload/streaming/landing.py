"""Streaming landing and running counts, exactly once across restarts."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.paths import is_data_path, path_parts
from lakeload.functions.times import audit_time_column
from lakeload.operators.export import path_exists, place_run_folder

DAY_COLUMN = "_day"


def land_distinct(spark: SparkSession, target: str, time_col: str):
    """A ``foreachBatch`` function landing each distinct row once into ``target``.

    The target is Parquet partitioned by the day of ``time_col``. A batch is
    reduced to its distinct rows, then anti-joined (NULL equal to NULL on
    every column) with the landed rows of the days it touches, so a repeat
    from any earlier batch, or a replay of this batch, adds nothing.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        cols = df.columns
        rows = df.distinct().withColumn(DAY_COLUMN, F.to_date(F.col(time_col)))
        if path_exists(spark, target):
            days = [r[0] for r in rows.select(DAY_COLUMN).distinct().collect()]
            landed = spark.read.parquet(target).where(
                F.col(DAY_COLUMN).isin(*[d for d in days if d is not None])
                | (F.col(DAY_COLUMN).isNull() if None in days else F.lit(False)))
            cond = reduce(lambda a, b: a & b,
                          [rows[c].eqNullSafe(landed[c]) for c in cols + [DAY_COLUMN]])
            rows = rows.join(landed, cond, "left_anti")
        rows.write.mode("append").partitionBy(DAY_COLUMN).parquet(target)

    return batch


def stream_dedup(stream: DataFrame, target: str, checkpoint: str, time_col: str = "logged_at"):
    """Starts landing ``stream`` into ``target`` with exact repeats removed; runs what is available."""
    spark = stream.sparkSession
    return (stream.writeStream.foreachBatch(land_distinct(spark, target, time_col))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def audited_runs(rows: DataFrame) -> DataFrame:
    """Valid audited runs of raw audit rows: data-path file name, folder and IST start day."""
    p = path_parts(F.col("filename"))
    start = audit_time_column(F.col("start_date"))
    return rows.where(is_data_path(F.col("filename")) & start.isNotNull()).select(
        "filename", p["folder"].alias("folder"), F.to_date(start).alias("day"))


def count_audit_runs(spark: SparkSession, seen: str):
    """A ``foreachBatch`` function adding each batch's new file names to the ``seen`` table."""

    def batch(df: DataFrame, batch_id: int) -> None:
        runs = audited_runs(df).groupBy("filename").agg(
            F.min(F.struct("day", "folder")).alias("_f")).select("filename", "_f.folder", "_f.day")
        if path_exists(spark, seen):
            runs = runs.join(spark.read.parquet(seen).select("filename"), "filename", "left_anti")
        runs.write.mode("append").parquet(seen)

    return batch


def audit_counts(spark: SparkSession, seen: str) -> DataFrame:
    """Running count of distinct audited runs per folder and day."""
    schema = "filename string, folder string, day date"
    s = spark.read.parquet(seen) if path_exists(spark, seen) else spark.createDataFrame([], schema)
    return s.groupBy("folder", "day").agg(F.count(F.lit(1)).alias("n_runs"))


def stream_audit_counts(stream: DataFrame, seen: str, checkpoint: str):
    spark = stream.sparkSession
    return (stream.writeStream.foreachBatch(count_audit_runs(spark, seen))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


LATENESS = dt.timedelta(hours=6)


def count_hourly(spark: SparkSession, out: str, lateness: dt.timedelta = LATENESS):
    """A ``foreachBatch`` function counting rows per unit and event hour, with a lateness bound.

    A row counts only if its event time is no more than ``lateness`` before
    the greatest event time of the earlier batches. Each batch writes its
    counts and its greatest event time under its own batch id (replacing a
    replay's), so totals stay exact across restarts.
    """
    secs = int(lateness.total_seconds())

    def batch(df: DataFrame, batch_id: int) -> None:
        marks = f"{out}/marks"
        prev = None
        if path_exists(spark, marks):
            prev = spark.read.parquet(marks).where(F.col("batch_id") < batch_id).agg(
                F.max("max_event")).first()[0]
        rows = df.where(F.col("sent_at").isNotNull())
        if prev is not None:
            limit = prev - dt.timedelta(seconds=secs)
            rows = rows.where(F.col("sent_at") >= F.lit(limit.isoformat(sep=" ")).cast("timestamp_ntz"))
        counts = rows.groupBy(F.upper(F.trim("unit_code")).alias("unit"),
                              F.date_trunc("hour", F.col("sent_at")).cast("timestamp_ntz").alias("hour_start")
                              ).agg(F.count(F.lit(1)).alias("n_rows"))
        # a replayed batch replaces only its own earlier output (checked by marker)
        staged = f"{out}/staging/{uuid.uuid4().hex}"
        counts.write.mode("errorifexists").parquet(staged)
        place_run_folder(spark, staged, f"{out}/counts/batch_id={batch_id}", f"counts|{batch_id}")
        mx = df.agg(F.max("sent_at")).first()[0]
        staged = f"{out}/staging/{uuid.uuid4().hex}"
        spark.createDataFrame([(batch_id, mx)], "batch_id bigint, max_event timestamp_ntz").write.mode(
            "errorifexists").parquet(staged)
        place_run_folder(spark, staged, f"{marks}/b={batch_id}", f"marks|{batch_id}")

    return batch


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Totals of the per-batch counts: unit, hour_start, n_rows."""
    schema = T.StructType([T.StructField("unit", T.StringType()),
                           T.StructField("hour_start", T.TimestampNTZType()),
                           T.StructField("n_rows", T.LongType())])
    if not path_exists(spark, f"{out}/counts"):
        return spark.createDataFrame([], schema)
    c = spark.read.schema(schema).parquet(f"{out}/counts")
    return c.groupBy("unit", "hour_start").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))


def stream_hourly_counts(stream: DataFrame, out: str, checkpoint: str):
    spark = stream.sparkSession
    return (stream.writeStream.foreachBatch(count_hourly(spark, out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
