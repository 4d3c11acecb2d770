"""Source quality reports: keys, lateness, repeats and text that breaks the line format."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.paths import DEFAULT_ZONE
from lakeload.functions.times import ntz_literal, utc_of_local
from lakeload.plans.common import seconds_between
from lakeload.sources.tables import read_table

QUALITY_TABLES = ("plant_messages", "grade_master", "dispatch_notes")


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "plant_messages")


# Keys per block when key order is checked; a block's distinct keys are sorted together.
KEY_BLOCK = 1 << 20


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def source_key_check(messages: DataFrame, block: int = KEY_BLOCK) -> DataFrame:
    """Per source table: rows, NULL keys, repeated keys, rows inserted out of key order, fitness.

    A row is out of order when a row of the same table has a higher key and an
    earlier insert time. Rows are first reduced to one row per (table, key)
    with the earliest insert time; the earliest insert time over all higher
    keys then comes from a window within key blocks of at most ``block``
    distinct keys plus a suffix over the per-block minima, so no task holds a
    whole table.
    """
    t, k, ts = F.col("source_table"), F.col("msg_id"), F.col("logged_at")
    keys = messages.where(k.isNotNull()).groupBy("source_table", "msg_id").agg(
        F.min(ts).alias("_first"), F.count(F.lit(1)).alias("_n")).withColumn(
        "_blk", F.floor(k / block))
    blocks = keys.groupBy("source_table", "_blk").agg(F.min("_first").alias("_bmin"))
    wb = Window.partitionBy("source_table").orderBy(F.desc("_blk")).rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_after_blk", F.min("_bmin").over(wb))
    wk = Window.partitionBy("source_table", "_blk").orderBy(F.desc("msg_id")).rowsBetween(
        Window.unboundedPreceding, -1)
    keys = keys.withColumn("_in_blk", F.min("_first").over(wk)).join(blocks, ["source_table", "_blk"])
    later_min = keys.select("source_table", "msg_id", "_n",
                            F.least("_in_blk", "_after_blk").alias("_later_min"))
    late = messages.where(k.isNotNull()).join(later_min, ["source_table", "msg_id"]).groupBy(
        "source_table").agg(F.count_if(F.col("_later_min") < ts).alias("n_out_of_order"))
    dups = later_min.groupBy("source_table").agg(F.count_if(F.col("_n") > 1).alias("n_dup_keys"))
    base = messages.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(k.isNull()).alias("n_null_keys"))
    j = base.join(dups, "source_table", "left").join(late, "source_table", "left")
    return j.select("source_table", "n_rows", _zero("n_null_keys").alias("n_null_keys"),
                    _zero("n_dup_keys").alias("n_dup_keys"), _zero("n_out_of_order").alias("n_out_of_order"),
                    ((_zero("n_null_keys") == 0) & (_zero("n_dup_keys") == 0) & (_zero("n_out_of_order") == 0)
                     ).alias("fit_for_offset"))


SOURCE_KEY_CHECK_SQL = """
WITH k AS (SELECT source_table, msg_id, min(logged_at) AS f, count(*) AS n FROM plant_messages
           WHERE msg_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, min(f) OVER (PARTITION BY source_table ORDER BY msg_id DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later FROM k),
o AS (SELECT p.source_table, count(*) FILTER (WHERE s.later < p.logged_at) AS n_out_of_order
      FROM plant_messages p JOIN s ON p.source_table = s.source_table AND p.msg_id = s.msg_id GROUP BY 1),
d AS (SELECT source_table, count(*) FILTER (WHERE n > 1) AS n_dup_keys FROM k GROUP BY 1),
b AS (SELECT source_table, count(*) AS n_rows, count(*) FILTER (WHERE msg_id IS NULL) AS n_null_keys
      FROM plant_messages GROUP BY 1)
SELECT b.source_table, b.n_rows, b.n_null_keys, coalesce(d.n_dup_keys, 0) AS n_dup_keys,
       coalesce(o.n_out_of_order, 0) AS n_out_of_order,
       b.n_null_keys = 0 AND coalesce(d.n_dup_keys, 0) = 0 AND coalesce(o.n_out_of_order, 0) = 0 AS fit_for_offset
FROM b LEFT JOIN d USING (source_table) LEFT JOIN o USING (source_table)
"""


def source_key_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_key_check(_messages(spark, tables_dir))


def late_event_rows(messages: DataFrame) -> DataFrame:
    """Rows per source table and delay band (insert time minus event time), with the largest delay."""
    us = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("logged_at"))
    band = (F.when(us < 0, "future").when(us < 3_600_000_000, "on_time")
            .when(us < 86_400_000_000, "hours").otherwise("days"))
    d = messages.where(F.col("sent_at").isNotNull()).select(
        "source_table", band.alias("band"), seconds_between(F.col("sent_at"), F.col("logged_at")).alias("s"))
    return d.groupBy("source_table", "band").agg(F.count(F.lit(1)).alias("n_rows"),
                                                  F.max("s").cast("bigint").alias("max_delay_seconds"))


LATE_EVENT_ROWS_SQL = """
WITH d AS (SELECT source_table, epoch_us(logged_at) - epoch_us(sent_at) AS us FROM plant_messages
           WHERE sent_at IS NOT NULL)
SELECT source_table,
       CASE WHEN us < 0 THEN 'future' WHEN us < 3600000000 THEN 'on_time'
            WHEN us < 86400000000 THEN 'hours' ELSE 'days' END AS band,
       count(*) AS n_rows, CAST(max(trunc(us / 1000000)) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1, 2
"""


def late_event_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_event_rows(_messages(spark, tables_dir))


def future_timestamps(messages: DataFrame) -> DataFrame:
    """Per unit (trimmed, upper case): rows whose event time is after their insert time."""
    f = messages.where(F.col("sent_at") > F.col("logged_at")).where(F.col("unit_code").isNotNull())
    return f.groupBy(F.upper(F.trim("unit_code")).alias("unit")).agg(
        F.count(F.lit(1)).alias("n_future"),
        F.max(seconds_between(F.col("logged_at"), F.col("sent_at"))).alias("max_ahead_seconds"))


FUTURE_TIMESTAMPS_SQL = """
SELECT upper(trim(unit_code)) AS unit, count(*) AS n_future,
       CAST(max(trunc((epoch_us(sent_at) - epoch_us(logged_at)) / 1000000)) AS BIGINT) AS max_ahead_seconds
FROM plant_messages WHERE sent_at > logged_at AND unit_code IS NOT NULL GROUP BY 1
"""


def future_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return future_timestamps(_messages(spark, tables_dir))


def source_row_counts(messages: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rows and highest key per source table and local insert day."""
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("logged_at")))
    return messages.groupBy("source_table", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("msg_id").alias("max_key"))


SOURCE_ROW_COUNTS_SQL = """
SELECT source_table, CAST(logged_at + INTERVAL 330 MINUTE AS DATE) AS day, count(*) AS n_rows,
       max(msg_id) AS max_key
FROM plant_messages GROUP BY 1, 2
"""


def source_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_row_counts(_messages(spark, tables_dir))


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows (all columns, NULL equal to NULL) and extra copies of one table."""
    n = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return n.agg(F.sum("_c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
                 ).select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows",
                          (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_extra_copies"))


def duplicate_rows_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [duplicate_rows(read_table(spark, tables_dir, t), t) for t in ("plant_messages", "dispatch_notes")]
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'plant_messages' AS table_name, (SELECT count(*) FROM plant_messages) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM plant_messages)) AS n_distinct_rows,
       (SELECT count(*) FROM plant_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plant_messages)) AS n_extra_copies
UNION ALL
SELECT 'dispatch_notes', (SELECT count(*) FROM dispatch_notes),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatch_notes)),
       (SELECT count(*) FROM dispatch_notes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatch_notes))
"""


def resent_messages(messages: DataFrame) -> DataFrame:
    """Keys with two or more distinct rows: versions, first and last insert, status of the last."""
    distinct = messages.distinct()
    g = distinct.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
        F.max(F.struct("logged_at", "status")).alias("_last"))
    return g.where(F.col("n_versions") >= 2).select(
        "msg_id", "n_versions", "first_logged", "last_logged", F.col("_last.status").alias("last_status"))


RESENT_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM plant_messages),
g AS (SELECT msg_id, count(*) AS n_versions, min(logged_at) AS first_logged, max(logged_at) AS last_logged,
             arg_max(status, (logged_at, status)) AS last_status FROM d GROUP BY msg_id)
SELECT * FROM g WHERE n_versions >= 2
"""


def resent_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_messages(_messages(spark, tables_dir))


def _unpivot_counts(row_df: DataFrame, table: str, columns: list[str], metrics: list[str]) -> DataFrame:
    """One row per column from a one-row frame holding ``{metric}__{column}`` aggregates."""
    pieces = [F.struct(F.lit(c).alias("column_name"),
                       *[F.col(f"{m}__{c}").cast("bigint").alias(m) for m in metrics]) for c in columns]
    return row_df.select(F.explode(F.array(*pieces)).alias("r")).select(
        F.lit(table).alias("table_name"), "r.*")


def text_breakers(df: DataFrame, table: str) -> DataFrame:
    """Per string column: values holding ", ", a line break, the text null, or nothing."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for c in cols:
        v = F.col(c)
        aggs += [F.count_if(v.contains(", ")).alias(f"n_comma__{c}"),
                 F.count_if(v.contains("\n") | v.contains("\r")).alias(f"n_newline__{c}"),
                 F.count_if(F.lower(F.trim(v)) == "null").alias(f"n_null_text__{c}"),
                 F.count_if(v == "").alias(f"n_empty__{c}")]
    return _unpivot_counts(df.agg(*aggs), table, cols, ["n_comma", "n_newline", "n_null_text", "n_empty"])


def text_breakers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [text_breakers(read_table(spark, tables_dir, t), t) for t in QUALITY_TABLES])


# Per string column of the three source tables.
TEXT_BREAKERS_SQL = """
SELECT 'plant_messages' AS table_name, 'source_table' AS column_name, count(*) FILTER (WHERE contains(source_table, ', ')) AS n_comma, count(*) FILTER (WHERE contains(source_table, chr(10)) OR contains(source_table, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(source_table)) = 'null') AS n_null_text, count(*) FILTER (WHERE source_table = '') AS n_empty FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'unit_code' AS column_name, count(*) FILTER (WHERE contains(unit_code, ', ')) AS n_comma, count(*) FILTER (WHERE contains(unit_code, chr(10)) OR contains(unit_code, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(unit_code)) = 'null') AS n_null_text, count(*) FILTER (WHERE unit_code = '') AS n_empty FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'heat_no' AS column_name, count(*) FILTER (WHERE contains(heat_no, ', ')) AS n_comma, count(*) FILTER (WHERE contains(heat_no, chr(10)) OR contains(heat_no, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(heat_no)) = 'null') AS n_null_text, count(*) FILTER (WHERE heat_no = '') AS n_empty FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'msg_type' AS column_name, count(*) FILTER (WHERE contains(msg_type, ', ')) AS n_comma, count(*) FILTER (WHERE contains(msg_type, chr(10)) OR contains(msg_type, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(msg_type)) = 'null') AS n_null_text, count(*) FILTER (WHERE msg_type = '') AS n_empty FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE contains(status, ', ')) AS n_comma, count(*) FILTER (WHERE contains(status, chr(10)) OR contains(status, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(status)) = 'null') AS n_null_text, count(*) FILTER (WHERE status = '') AS n_empty FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'payload' AS column_name, count(*) FILTER (WHERE contains(payload, ', ')) AS n_comma, count(*) FILTER (WHERE contains(payload, chr(10)) OR contains(payload, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(payload)) = 'null') AS n_null_text, count(*) FILTER (WHERE payload = '') AS n_empty FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'crc' AS column_name, count(*) FILTER (WHERE contains(crc, ', ')) AS n_comma, count(*) FILTER (WHERE contains(crc, chr(10)) OR contains(crc, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(crc)) = 'null') AS n_null_text, count(*) FILTER (WHERE crc = '') AS n_empty FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'note' AS column_name, count(*) FILTER (WHERE contains(note, ', ')) AS n_comma, count(*) FILTER (WHERE contains(note, chr(10)) OR contains(note, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(note)) = 'null') AS n_null_text, count(*) FILTER (WHERE note = '') AS n_empty FROM plant_messages
UNION ALL
SELECT 'grade_master' AS table_name, 'grade_code' AS column_name, count(*) FILTER (WHERE contains(grade_code, ', ')) AS n_comma, count(*) FILTER (WHERE contains(grade_code, chr(10)) OR contains(grade_code, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(grade_code)) = 'null') AS n_null_text, count(*) FILTER (WHERE grade_code = '') AS n_empty FROM grade_master
UNION ALL
SELECT 'grade_master' AS table_name, 'family' AS column_name, count(*) FILTER (WHERE contains(family, ', ')) AS n_comma, count(*) FILTER (WHERE contains(family, chr(10)) OR contains(family, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(family)) = 'null') AS n_null_text, count(*) FILTER (WHERE family = '') AS n_empty FROM grade_master
UNION ALL
SELECT 'grade_master' AS table_name, 'remarks' AS column_name, count(*) FILTER (WHERE contains(remarks, ', ')) AS n_comma, count(*) FILTER (WHERE contains(remarks, chr(10)) OR contains(remarks, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(remarks)) = 'null') AS n_null_text, count(*) FILTER (WHERE remarks = '') AS n_empty FROM grade_master
UNION ALL
SELECT 'dispatch_notes' AS table_name, 'yard' AS column_name, count(*) FILTER (WHERE contains(yard, ', ')) AS n_comma, count(*) FILTER (WHERE contains(yard, chr(10)) OR contains(yard, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(yard)) = 'null') AS n_null_text, count(*) FILTER (WHERE yard = '') AS n_empty FROM dispatch_notes
UNION ALL
SELECT 'dispatch_notes' AS table_name, 'coil_no' AS column_name, count(*) FILTER (WHERE contains(coil_no, ', ')) AS n_comma, count(*) FILTER (WHERE contains(coil_no, chr(10)) OR contains(coil_no, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(coil_no)) = 'null') AS n_null_text, count(*) FILTER (WHERE coil_no = '') AS n_empty FROM dispatch_notes
UNION ALL
SELECT 'dispatch_notes' AS table_name, 'truck_ref' AS column_name, count(*) FILTER (WHERE contains(truck_ref, ', ')) AS n_comma, count(*) FILTER (WHERE contains(truck_ref, chr(10)) OR contains(truck_ref, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(truck_ref)) = 'null') AS n_null_text, count(*) FILTER (WHERE truck_ref = '') AS n_empty FROM dispatch_notes
UNION ALL
SELECT 'dispatch_notes' AS table_name, 'note' AS column_name, count(*) FILTER (WHERE contains(note, ', ')) AS n_comma, count(*) FILTER (WHERE contains(note, chr(10)) OR contains(note, chr(13))) AS n_newline, count(*) FILTER (WHERE lower(trim(note)) = 'null') AS n_null_text, count(*) FILTER (WHERE note = '') AS n_empty FROM dispatch_notes
"""


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, NULLs and distinct non-null values.

    Each column is grouped on its own. Several distinct counts in one aggregation
    would copy every row once per column, with room for all columns in each copy.
    """
    def profile(c: str) -> DataFrame:
        values = df.groupBy(F.col(c).alias("v")).agg(F.count("*").alias("n"))
        return values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
                          F.count("v").alias("n_distinct")).select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "n_rows", "n_null", "n_distinct")

    return reduce(DataFrame.unionByName, [profile(c) for c in df.columns])


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [null_profile(read_table(spark, tables_dir, t), t) for t in QUALITY_TABLES])


# Per column of the three source tables.
NULL_PROFILE_SQL = """
SELECT 'plant_messages' AS table_name, 'msg_id' AS column_name, count(*) AS n_rows, count(*) - count(msg_id) AS n_null, count(DISTINCT msg_id) AS n_distinct FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'source_table' AS column_name, count(*) AS n_rows, count(*) - count(source_table) AS n_null, count(DISTINCT source_table) AS n_distinct FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'logged_at' AS column_name, count(*) AS n_rows, count(*) - count(logged_at) AS n_null, count(DISTINCT logged_at) AS n_distinct FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'sent_at' AS column_name, count(*) AS n_rows, count(*) - count(sent_at) AS n_null, count(DISTINCT sent_at) AS n_distinct FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'unit_code' AS column_name, count(*) AS n_rows, count(*) - count(unit_code) AS n_null, count(DISTINCT unit_code) AS n_distinct FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'heat_no' AS column_name, count(*) AS n_rows, count(*) - count(heat_no) AS n_null, count(DISTINCT heat_no) AS n_distinct FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'msg_type' AS column_name, count(*) AS n_rows, count(*) - count(msg_type) AS n_null, count(DISTINCT msg_type) AS n_distinct FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'status' AS column_name, count(*) AS n_rows, count(*) - count(status) AS n_null, count(DISTINCT status) AS n_distinct FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'payload' AS column_name, count(*) AS n_rows, count(*) - count(payload) AS n_null, count(DISTINCT payload) AS n_distinct FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'crc' AS column_name, count(*) AS n_rows, count(*) - count(crc) AS n_null, count(DISTINCT crc) AS n_distinct FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'temp_c' AS column_name, count(*) AS n_rows, count(*) - count(temp_c) AS n_null, count(DISTINCT temp_c) AS n_distinct FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'weight_kg' AS column_name, count(*) AS n_rows, count(*) - count(weight_kg) AS n_null, count(DISTINCT weight_kg) AS n_distinct FROM plant_messages
UNION ALL
SELECT 'plant_messages' AS table_name, 'note' AS column_name, count(*) AS n_rows, count(*) - count(note) AS n_null, count(DISTINCT note) AS n_distinct FROM plant_messages
UNION ALL
SELECT 'grade_master' AS table_name, 'grade_id' AS column_name, count(*) AS n_rows, count(*) - count(grade_id) AS n_null, count(DISTINCT grade_id) AS n_distinct FROM grade_master
UNION ALL
SELECT 'grade_master' AS table_name, 'grade_code' AS column_name, count(*) AS n_rows, count(*) - count(grade_code) AS n_null, count(DISTINCT grade_code) AS n_distinct FROM grade_master
UNION ALL
SELECT 'grade_master' AS table_name, 'family' AS column_name, count(*) AS n_rows, count(*) - count(family) AS n_null, count(DISTINCT family) AS n_distinct FROM grade_master
UNION ALL
SELECT 'grade_master' AS table_name, 'c_pct' AS column_name, count(*) AS n_rows, count(*) - count(c_pct) AS n_null, count(DISTINCT c_pct) AS n_distinct FROM grade_master
UNION ALL
SELECT 'grade_master' AS table_name, 'mn_pct' AS column_name, count(*) AS n_rows, count(*) - count(mn_pct) AS n_null, count(DISTINCT mn_pct) AS n_distinct FROM grade_master
UNION ALL
SELECT 'grade_master' AS table_name, 'si_pct' AS column_name, count(*) AS n_rows, count(*) - count(si_pct) AS n_null, count(DISTINCT si_pct) AS n_distinct FROM grade_master
UNION ALL
SELECT 'grade_master' AS table_name, 'max_temp_c' AS column_name, count(*) AS n_rows, count(*) - count(max_temp_c) AS n_null, count(DISTINCT max_temp_c) AS n_distinct FROM grade_master
UNION ALL
SELECT 'grade_master' AS table_name, 'valid_from' AS column_name, count(*) AS n_rows, count(*) - count(valid_from) AS n_null, count(DISTINCT valid_from) AS n_distinct FROM grade_master
UNION ALL
SELECT 'grade_master' AS table_name, 'updated_at' AS column_name, count(*) AS n_rows, count(*) - count(updated_at) AS n_null, count(DISTINCT updated_at) AS n_distinct FROM grade_master
UNION ALL
SELECT 'grade_master' AS table_name, 'active' AS column_name, count(*) AS n_rows, count(*) - count(active) AS n_null, count(DISTINCT active) AS n_distinct FROM grade_master
UNION ALL
SELECT 'grade_master' AS table_name, 'remarks' AS column_name, count(*) AS n_rows, count(*) - count(remarks) AS n_null, count(DISTINCT remarks) AS n_distinct FROM grade_master
UNION ALL
SELECT 'dispatch_notes' AS table_name, 'yard' AS column_name, count(*) AS n_rows, count(*) - count(yard) AS n_null, count(DISTINCT yard) AS n_distinct FROM dispatch_notes
UNION ALL
SELECT 'dispatch_notes' AS table_name, 'coil_no' AS column_name, count(*) AS n_rows, count(*) - count(coil_no) AS n_null, count(DISTINCT coil_no) AS n_distinct FROM dispatch_notes
UNION ALL
SELECT 'dispatch_notes' AS table_name, 'dispatched_at' AS column_name, count(*) AS n_rows, count(*) - count(dispatched_at) AS n_null, count(DISTINCT dispatched_at) AS n_distinct FROM dispatch_notes
UNION ALL
SELECT 'dispatch_notes' AS table_name, 'truck_ref' AS column_name, count(*) AS n_rows, count(*) - count(truck_ref) AS n_null, count(DISTINCT truck_ref) AS n_distinct FROM dispatch_notes
UNION ALL
SELECT 'dispatch_notes' AS table_name, 'weight_t' AS column_name, count(*) AS n_rows, count(*) - count(weight_t) AS n_null, count(DISTINCT weight_t) AS n_distinct FROM dispatch_notes
UNION ALL
SELECT 'dispatch_notes' AS table_name, 'note' AS column_name, count(*) AS n_rows, count(*) - count(note) AS n_null, count(DISTINCT note) AS n_distinct FROM dispatch_notes
"""


WINDOW_DAYS = (dt.date(2024, 1, 21), dt.date(2024, 2, 10), dt.date(2024, 3, 1))


def window_overlap_repeats(df: DataFrame, ts_col: str, d1: dt.date, d2: dt.date, d3: dt.date,
                           zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rows in window A = [d1, d2] and B = [d2, d3] (local days), both, and new in B."""
    day = dt.timedelta(days=1)
    a0, a1 = utc_of_local(d1, zone), utc_of_local(d2 + day, zone)
    b0, b1 = utc_of_local(d2, zone), utc_of_local(d3 + day, zone)
    t = F.col(ts_col)
    in_a = (t >= ntz_literal(a0)) & (t < ntz_literal(a1))
    in_b = (t >= ntz_literal(b0)) & (t < ntz_literal(b1))
    r = df.agg(F.count_if(in_a).alias("rows_a"), F.count_if(in_b).alias("rows_b"),
               F.count_if(in_a & in_b).alias("rows_both"))
    return r.select("rows_a", "rows_b", "rows_both", (F.col("rows_b") - F.col("rows_both")).alias("new_in_b"))


def window_overlap_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_overlap_repeats(read_table(spark, tables_dir, "dispatch_notes"), "dispatched_at",
                                  *WINDOW_DAYS)


# Window A: 21 Jan to 10 Feb IST, B: 10 Feb to 1 Mar IST, as UTC bounds.
WINDOW_OVERLAP_REPEATS_SQL = """
WITH c AS (SELECT
  count(*) FILTER (WHERE dispatched_at >= TIMESTAMP '2024-01-20 18:30:00' AND dispatched_at < TIMESTAMP '2024-02-10 18:30:00') AS rows_a,
  count(*) FILTER (WHERE dispatched_at >= TIMESTAMP '2024-02-09 18:30:00' AND dispatched_at < TIMESTAMP '2024-03-01 18:30:00') AS rows_b,
  count(*) FILTER (WHERE dispatched_at >= TIMESTAMP '2024-02-09 18:30:00' AND dispatched_at < TIMESTAMP '2024-02-10 18:30:00') AS rows_both
  FROM dispatch_notes)
SELECT rows_a, rows_b, rows_both, rows_b - rows_both AS new_in_b FROM c
"""
