"""Reports over the lake's exported files and schema sidecars.

``lake_lines`` holds one row per physical line of a data file; a value with
a newline spans two lines. Files are grouped before any join, so every join
below is between per-file or per-sidecar summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.paths import is_data_path, path_parts
from lakeload.functions.render import LINE_SEP
from lakeload.operators.audit import audit_clean
from lakeload.plans.audit import audit_path_parts, audited_paths
from lakeload.plans.common import n_fields, small_side
from lakeload.session import fresh_dir
from lakeload.sources.tables import SETTINGS_TABLE, read_table

MAIN_FOLDER = "QUAL/"
MAIN_TABLE = "IF_CAST_STATUS_001"
SNAPSHOT_TABLE = "GRADE_MASTER"


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "lake_lines")


def _sidecars(spark, tables_dir):
    return read_table(spark, tables_dir, "schema_sidecars")


def _raw_audit(spark, tables_dir):
    return read_table(spark, tables_dir, "load_audit")


def lake_file_index(lines: DataFrame) -> DataFrame:
    """One row per data file: folder, IST run date and hour, table, counter and line count."""
    files = lines.where(is_data_path(F.col("file_path"))).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"))
    p = path_parts(F.col("file_path"))
    return files.select("file_path", p["folder"].alias("folder"), p["run_date"].alias("run_date"),
                        p["run_hour"].alias("run_hour"), p["table_name"].alias("table_name"),
                        p["counter"].alias("counter"), "n_lines")


_PATH_RE = r"'^([A-Za-z][A-Za-z0-9+.\-]*://[^/]*/)(.*?)([0-9]{4}\.[0-9]{2}\.[0-9]{2})/([0-9]{2})/([^/]+)-([0-9]+)$'"

LAKE_FILE_INDEX_SQL = rf"""
SELECT file_path, regexp_extract(file_path, {_PATH_RE}, 2) AS folder,
       CAST(strptime(regexp_extract(file_path, {_PATH_RE}, 3), '%Y.%m.%d') AS DATE) AS run_date,
       CAST(regexp_extract(file_path, {_PATH_RE}, 4) AS INTEGER) AS run_hour,
       regexp_extract(file_path, {_PATH_RE}, 5) AS table_name,
       CAST(regexp_extract(file_path, {_PATH_RE}, 6) AS BIGINT) AS counter,
       count(*) AS n_lines
FROM lake_lines WHERE regexp_matches(file_path, {_PATH_RE})
GROUP BY file_path
"""


def lake_file_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_file_index(_lines(spark, tables_dir))


def hourly_export_volume(lines: DataFrame) -> DataFrame:
    return lake_file_index(lines).groupBy("folder", "run_date", "run_hour").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").cast("bigint").alias("n_lines"))


HOURLY_EXPORT_VOLUME_SQL = f"""
SELECT folder, run_date, run_hour, count(*) AS n_files, sum(n_lines) AS n_lines
FROM ({LAKE_FILE_INDEX_SQL}) GROUP BY 1, 2, 3
"""


def hourly_export_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_export_volume(_lines(spark, tables_dir))


def daily_loaded_rows(lines: DataFrame) -> DataFrame:
    return lake_file_index(lines).groupBy("table_name", "run_date").agg(
        F.count(F.lit(1)).alias("n_runs"), F.sum("n_lines").cast("bigint").alias("n_lines"))


DAILY_LOADED_ROWS_SQL = f"""
SELECT table_name, run_date, count(*) AS n_runs, sum(n_lines) AS n_lines
FROM ({LAKE_FILE_INDEX_SQL}) GROUP BY 1, 2
"""


def daily_loaded_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_loaded_rows(_lines(spark, tables_dir))


def field_counts(lines: DataFrame) -> DataFrame:
    """Lines per (data file, field count): the only per-line work the checks below need."""
    return lines.where(is_data_path(F.col("file_path"))).groupBy(
        "file_path", n_fields(F.col("value")).alias("n_fields")).agg(F.count(F.lit(1)).alias("n"))


def sidecar_headers(sidecars: DataFrame) -> DataFrame:
    return sidecars.select(F.col("file_path").alias("sidecar_path"),
                           n_fields(F.col("value")).alias("header_columns"))


def _with_sidecar_path(files: DataFrame) -> DataFrame:
    p = path_parts(F.col("file_path"))
    return files.withColumn("sidecar_path", F.concat(p["root"], F.lit("schemas/"), p["folder"],
                                                     p["table_name"]))


def line_integrity_check(lines: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Per data file: lines, lines with the sidecar's field count, the rest, and whether a sidecar exists."""
    fc = _with_sidecar_path(field_counts(lines))
    j = fc.join(small_side(sidecar_headers(sidecars)), "sidecar_path", "left")
    has = F.col("header_columns").isNotNull()
    return j.groupBy("file_path").agg(
        F.max(has).alias("has_sidecar"),
        F.sum("n").cast("bigint").alias("n_lines"),
        F.sum(F.when(F.col("n_fields") == F.col("header_columns"), F.col("n")).otherwise(0)).alias("_g"),
    ).select("file_path", "has_sidecar", "n_lines",
             F.when(F.col("has_sidecar"), F.col("_g")).cast("bigint").alias("n_good"),
             F.when(F.col("has_sidecar"), F.col("n_lines") - F.col("_g")).cast("bigint").alias("n_bad"))


def line_integrity_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_integrity_check(_lines(spark, tables_dir), _sidecars(spark, tables_dir))


LINE_INTEGRITY_CHECK_SQL = rf"""
WITH l AS (SELECT file_path, len(string_split(value, ', ')) AS nf,
                  regexp_extract(file_path, {_PATH_RE}, 1) || 'schemas/' ||
                  regexp_extract(file_path, {_PATH_RE}, 2) || regexp_extract(file_path, {_PATH_RE}, 5) AS sp
           FROM lake_lines WHERE regexp_matches(file_path, {_PATH_RE})),
s AS (SELECT file_path AS sp, len(string_split(value, ', ')) AS hc FROM schema_sidecars)
SELECT l.file_path, bool_or(s.hc IS NOT NULL) AS has_sidecar, count(*) AS n_lines,
       CASE WHEN bool_or(s.hc IS NOT NULL) THEN count(*) FILTER (WHERE l.nf = s.hc) END AS n_good,
       CASE WHEN bool_or(s.hc IS NOT NULL) THEN count(*) FILTER (WHERE l.nf <> s.hc) END AS n_bad
FROM l LEFT JOIN s ON l.sp = s.sp GROUP BY l.file_path
"""


def orphan_runs(raw_audit: DataFrame, lines: DataFrame) -> DataFrame:
    """Paths audited without lines ('no_file') or with lines but no audit row ('no_audit')."""
    a = audited_paths(raw_audit).select(F.col("filename").alias("path"), F.lit(True).alias("_a"))
    f = lines.select(F.col("file_path").alias("path")).distinct().withColumn("_f", F.lit(True))
    j = a.join(f, "path", "full")
    return j.where(F.col("_a").isNull() | F.col("_f").isNull()).select(
        "path", F.when(F.col("_f").isNull(), "no_file").otherwise("no_audit").alias("kind"))


ORPHAN_RUNS_SQL = rf"""
WITH a AS (SELECT DISTINCT filename AS path FROM load_audit WHERE regexp_matches(filename, {_PATH_RE})),
f AS (SELECT DISTINCT file_path AS path FROM lake_lines)
SELECT path, 'no_file' AS kind FROM a WHERE path NOT IN (SELECT path FROM f)
UNION ALL
SELECT path, 'no_audit' AS kind FROM f WHERE path NOT IN (SELECT path FROM a)
"""


def orphan_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_runs(_raw_audit(spark, tables_dir), _lines(spark, tables_dir))


def counter_gaps(raw_audit: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (folder, table): counters strictly between the first and last seen that are missing."""
    seen = (audit_path_parts(raw_audit).select("folder", "table_name", "counter")
            .unionByName(lake_file_index(lines).select("folder", "table_name", "counter"))
            .distinct())
    w = Window.partitionBy("folder", "table_name").orderBy("counter")
    gaps = seen.withColumn("_next", F.lead("counter").over(w)).where(
        F.col("_next") - F.col("counter") > 1)
    return gaps.select("folder", "table_name", F.explode(
        F.sequence(F.col("counter") + 1, F.col("_next") - 1)).alias("missing_counter"))


COUNTER_GAPS_SQL = rf"""
WITH s AS (
  SELECT DISTINCT regexp_extract(p, {_PATH_RE}, 2) AS folder, regexp_extract(p, {_PATH_RE}, 5) AS table_name,
         CAST(regexp_extract(p, {_PATH_RE}, 6) AS BIGINT) AS counter
  FROM (SELECT filename AS p FROM load_audit UNION ALL SELECT file_path FROM lake_lines)
  WHERE regexp_matches(p, {_PATH_RE})),
n AS (SELECT *, lead(counter) OVER (PARTITION BY folder, table_name ORDER BY counter) AS nx FROM s)
SELECT folder, table_name, CAST(unnest(range(counter + 1, nx)) AS BIGINT) AS missing_counter
FROM n WHERE nx - counter > 1
"""


def counter_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counter_gaps(_raw_audit(spark, tables_dir), _lines(spark, tables_dir))


def schema_drift(sidecars: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sidecar: its name count against the most common field count of its table's lines."""
    fc = _with_sidecar_path(field_counts(lines)).groupBy("sidecar_path", "n_fields").agg(
        F.sum("n").alias("n"))
    modal = fc.groupBy("sidecar_path").agg(
        F.max(F.struct(F.col("n"), (-F.col("n_fields")).alias("neg"))).alias("_m")).select(
        "sidecar_path", (-F.col("_m.neg")).cast("int").alias("modal_fields"))
    h = sidecar_headers(sidecars).withColumn("header_columns", F.col("header_columns").cast("int"))
    j = h.join(modal, "sidecar_path", "left")
    return j.select(F.col("sidecar_path").alias("file_path"), "header_columns", "modal_fields",
                    (F.col("header_columns") != F.col("modal_fields")).alias("drift"))


SCHEMA_DRIFT_SQL = rf"""
WITH l AS (SELECT len(string_split(value, ', ')) AS nf,
                  regexp_extract(file_path, {_PATH_RE}, 1) || 'schemas/' ||
                  regexp_extract(file_path, {_PATH_RE}, 2) || regexp_extract(file_path, {_PATH_RE}, 5) AS sp
           FROM lake_lines WHERE regexp_matches(file_path, {_PATH_RE})),
c AS (SELECT sp, nf, count(*) AS n FROM l GROUP BY 1, 2),
m AS (SELECT sp, nf AS modal FROM (SELECT *, row_number() OVER (PARTITION BY sp ORDER BY n DESC, nf) AS rn FROM c)
      WHERE rn = 1)
SELECT s.file_path, CAST(len(string_split(s.value, ', ')) AS INTEGER) AS header_columns,
       CAST(m.modal AS INTEGER) AS modal_fields,
       len(string_split(s.value, ', ')) <> m.modal AS drift
FROM schema_sidecars s LEFT JOIN m ON m.sp = s.file_path
"""


def schema_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_drift(_sidecars(spark, tables_dir), _lines(spark, tables_dir))


ROW_START_RE = r"^-?[0-9]+(\.[0-9]+)?$"


def export_row_reconcile(lines: DataFrame, raw_audit: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Per audited data file: physical lines against reconstructed rows.

    Rows = lines with the sidecar's field count, plus broken lines that start
    a row (first field is a number). Without a sidecar, rows are unknown.
    """
    first_is_number = F.split(F.col("value"), LINE_SEP, 2).getItem(0).rlike(ROW_START_RE)
    per = lines.where(is_data_path(F.col("file_path"))).groupBy(
        "file_path", n_fields(F.col("value")).alias("n_fields"), first_is_number.alias("_start")).agg(
        F.count(F.lit(1)).alias("n"))
    per = per.join(audited_paths(raw_audit).withColumnRenamed("filename", "file_path"), "file_path",
                   "left_semi")
    j = _with_sidecar_path(per).join(small_side(sidecar_headers(sidecars)), "sidecar_path", "left")
    good = F.col("n_fields") == F.col("header_columns")
    g = j.groupBy("file_path").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.max(F.col("header_columns").isNotNull()).alias("_has"),
        F.sum(F.when(good | (~good & F.col("_start")), F.col("n")).otherwise(0)).alias("_rows"))
    rows = F.when(F.col("_has"), F.col("_rows")).cast("bigint")
    return g.select("file_path", "n_lines", rows.alias("n_rows"),
                    (F.col("n_lines") != rows).alias("mismatch"))


EXPORT_ROW_RECONCILE_SQL = rf"""
WITH l AS (SELECT file_path, len(string_split(value, ', ')) AS nf,
                  regexp_full_match(string_split(value, ', ')[1], '-?[0-9]+(\.[0-9]+)?') AS st,
                  regexp_extract(file_path, {_PATH_RE}, 1) || 'schemas/' ||
                  regexp_extract(file_path, {_PATH_RE}, 2) || regexp_extract(file_path, {_PATH_RE}, 5) AS sp
           FROM lake_lines WHERE regexp_matches(file_path, {_PATH_RE})
             AND file_path IN (SELECT filename FROM load_audit)),
s AS (SELECT file_path AS sp, len(string_split(value, ', ')) AS hc FROM schema_sidecars),
g AS (SELECT l.file_path, count(*) AS n_lines, bool_or(s.hc IS NOT NULL) AS has,
             count(*) FILTER (WHERE l.nf = s.hc OR (l.nf <> s.hc AND l.st)) AS r
      FROM l LEFT JOIN s ON l.sp = s.sp GROUP BY l.file_path)
SELECT file_path, n_lines, CASE WHEN has THEN r END AS n_rows,
       n_lines <> (CASE WHEN has THEN r END) AS mismatch FROM g
"""


def export_row_reconcile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_row_reconcile(_lines(spark, tables_dir), _raw_audit(spark, tables_dir),
                                _sidecars(spark, tables_dir))


def feed_run_history(raw_audit: DataFrame, lines: DataFrame, folder: str, table: str) -> DataFrame:
    """One feed table's runs in counter order: start time, lines, and which of audit and file exist."""
    a = audit_clean(raw_audit).where((F.col("folder") == folder) & (F.col("table_name") == table)).groupBy(
        "counter").agg(F.min("start_date").alias("start_date")).withColumn("has_audit", F.lit(True))
    f = lake_file_index(lines).where((F.col("folder") == folder) & (F.col("table_name") == table)).groupBy(
        "counter").agg(F.sum("n_lines").alias("n_lines")).withColumn("has_file", F.lit(True))
    j = a.join(f, "counter", "full")
    return j.select("counter", "start_date",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("has_audit", F.lit(False)).alias("has_audit"),
                    F.coalesce("has_file", F.lit(False)).alias("has_file")).orderBy("counter")


def feed_run_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_run_history(_raw_audit(spark, tables_dir), _lines(spark, tables_dir), MAIN_FOLDER,
                            MAIN_TABLE)


def latest_snapshot(lines: DataFrame, settings: DataFrame) -> DataFrame:
    """Lines of the newest run file of each update feed's folder and table."""
    feeds = settings.where(F.col("table_type") == "update").select(
        F.col("output_folder").alias("folder"), "table_name").distinct()
    idx = lake_file_index(lines).join(small_side(feeds), ["folder", "table_name"], "left_semi")
    newest = idx.groupBy("folder", "table_name").agg(
        F.max(F.struct("counter", "run_date", "run_hour", "file_path")).alias("_m")).select(
        F.col("_m.file_path").alias("file_path"))
    return lines.join(small_side(newest), "file_path", "left_semi").select("file_path", "value")


LATEST_SNAPSHOT_SQL = f"""
WITH i AS ({LAKE_FILE_INDEX_SQL}),
u AS (SELECT DISTINCT output_folder AS folder, table_name FROM feed_settings WHERE table_type = 'update'),
r AS (SELECT i.*, row_number() OVER (PARTITION BY i.folder, i.table_name
                                     ORDER BY counter DESC, run_date DESC, run_hour DESC, file_path DESC) AS rn
      FROM i JOIN u ON i.folder = u.folder AND i.table_name = u.table_name)
SELECT l.file_path, l.value FROM lake_lines l WHERE l.file_path IN (SELECT file_path FROM r WHERE rn = 1)
"""


def latest_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshot(_lines(spark, tables_dir), read_table(spark, tables_dir, SETTINGS_TABLE))


def keyed_lines(lines: DataFrame, table: str) -> DataFrame:
    """Lines of a table's data files with folder, counter and the first field as a bigint key."""
    idx = lines.where(is_data_path(F.col("file_path")))
    p = path_parts(F.col("file_path"))
    first = F.split(F.col("value"), LINE_SEP, 2).getItem(0)
    return idx.select(p["folder"].alias("folder"), p["table_name"].alias("table_name"),
                      p["counter"].alias("counter"), "file_path", "value",
                      F.when(first.rlike(r"^-?[0-9]+$"), first.try_cast("bigint")).alias("key")
                      ).where(F.col("table_name") == table)


def snapshot_diff(lines: DataFrame, table: str) -> DataFrame:
    """Per pair of consecutive runs in a folder: keys inserted, deleted or updated."""
    kl = keyed_lines(lines, table).where(F.col("key").isNotNull()).select(
        "folder", "counter", "key", "value").distinct()
    runs = kl.select("folder", "counter").distinct()
    w = Window.partitionBy("folder").orderBy("counter")
    pairs = runs.withColumn("c_prev", F.lag("counter").over(w)).where(F.col("c_prev").isNotNull())
    pairs = small_side(pairs)
    cur = kl.join(pairs, ["folder", "counter"])  # lines of c, tagged with c_prev
    prev = kl.withColumnRenamed("counter", "c_prev").join(pairs, ["folder", "c_prev"])
    cur_keys = cur.select("folder", "counter", "key").distinct().withColumn("_in_c", F.lit(True))
    prev_keys = prev.select("folder", "counter", "key").distinct().withColumn("_in_p", F.lit(True))
    changed = (cur.select("folder", "counter", "key", "value")
               .join(prev.select("folder", "counter", "key", "value"),
                     ["folder", "counter", "key", "value"], "left_anti")
               .select("folder", "counter", "key").distinct().withColumn("_chg", F.lit(True)))
    j = cur_keys.join(prev_keys, ["folder", "counter", "key"], "full").join(
        changed, ["folder", "counter", "key"], "left")
    change = (F.when(F.col("_in_p").isNull(), "insert")
              .when(F.col("_in_c").isNull(), "delete")
              .when(F.col("_chg"), "update"))
    return j.select("folder", "counter", "key", change.alias("change")).where(F.col("change").isNotNull())


SNAPSHOT_DIFF_SQL = rf"""
WITH k AS (
  SELECT DISTINCT regexp_extract(file_path, {_PATH_RE}, 2) AS folder,
         CAST(regexp_extract(file_path, {_PATH_RE}, 6) AS BIGINT) AS counter,
         CAST(string_split(value, ', ')[1] AS BIGINT) AS key, value
  FROM lake_lines WHERE regexp_matches(file_path, {_PATH_RE})
    AND regexp_extract(file_path, {_PATH_RE}, 5) = '{SNAPSHOT_TABLE}'
    AND regexp_full_match(string_split(value, ', ')[1], '-?[0-9]{{1,18}}')),
r AS (SELECT DISTINCT folder, counter FROM k),
p AS (SELECT folder, counter, lag(counter) OVER (PARTITION BY folder ORDER BY counter) AS c_prev FROM r),
p2 AS (SELECT * FROM p WHERE c_prev IS NOT NULL),
ck AS (SELECT DISTINCT p2.folder, p2.counter, k.key FROM p2 JOIN k ON k.folder = p2.folder AND k.counter = p2.counter),
pk AS (SELECT DISTINCT p2.folder, p2.counter, k.key FROM p2 JOIN k ON k.folder = p2.folder AND k.counter = p2.c_prev),
ch AS (SELECT DISTINCT p2.folder, p2.counter, c.key FROM p2 JOIN k c ON c.folder = p2.folder AND c.counter = p2.counter
       WHERE NOT EXISTS (SELECT 1 FROM k o WHERE o.folder = p2.folder AND o.counter = p2.c_prev
                         AND o.key = c.key AND o.value = c.value))
SELECT coalesce(ck.folder, pk.folder) AS folder, coalesce(ck.counter, pk.counter) AS counter,
       coalesce(ck.key, pk.key) AS key,
       CASE WHEN pk.key IS NULL THEN 'insert' WHEN ck.key IS NULL THEN 'delete' ELSE 'update' END AS change
FROM ck FULL JOIN pk ON ck.folder = pk.folder AND ck.counter = pk.counter AND ck.key = pk.key
LEFT JOIN ch ON ch.folder = coalesce(ck.folder, pk.folder) AND ch.counter = coalesce(ck.counter, pk.counter)
            AND ch.key = coalesce(ck.key, pk.key)
WHERE pk.key IS NULL OR ck.key IS NULL OR ch.key IS NOT NULL
"""


def snapshot_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_diff(_lines(spark, tables_dir), SNAPSHOT_TABLE)


def lake_readback(lines: DataFrame, sidecars: DataFrame, table: str):
    """(parsed, quarantine) for a table's data files.

    Each line is split on ", "; a line with as many fields as its sidecar has
    names becomes a row of ``fields`` (the text ``null`` read as NULL). Other
    lines, and lines of files without a sidecar, go to quarantine with their
    field count.
    """
    kl = _with_sidecar_path(keyed_lines(lines, table).select("file_path", "value"))
    j = kl.join(small_side(sidecar_headers(sidecars)), "sidecar_path", "left")
    parts = F.split(F.col("value"), LINE_SEP, -1)
    ok = F.size(parts) == F.col("header_columns")
    parsed = j.where(ok).select(
        "file_path", F.transform(parts, lambda x: F.when(x != "null", x)).alias("fields"))
    quarantine = j.where(~F.coalesce(ok, F.lit(False))).select(
        "file_path", "value", F.size(parts).alias("n_fields"))
    return parsed, quarantine


def lake_readback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows' file and key for the main table; quarantined lines are written apart."""
    parsed, quarantine = lake_readback(_lines(spark, tables_dir), _sidecars(spark, tables_dir), MAIN_TABLE)
    quarantine.write.mode("errorifexists").parquet(fresh_dir(spark, "readback_quarantine"))
    first = F.col("fields").getItem(0)
    return parsed.select("file_path", F.when(first.rlike(r"^-?[0-9]+$"), first.try_cast("bigint")
                                            ).alias("msg_id"))


LAKE_READBACK_SQL = rf"""
WITH l AS (SELECT file_path, value,
                  regexp_extract(file_path, {_PATH_RE}, 1) || 'schemas/' ||
                  regexp_extract(file_path, {_PATH_RE}, 2) || regexp_extract(file_path, {_PATH_RE}, 5) AS sp
           FROM lake_lines WHERE regexp_matches(file_path, {_PATH_RE})
             AND regexp_extract(file_path, {_PATH_RE}, 5) = '{MAIN_TABLE}'),
s AS (SELECT file_path AS sp, len(string_split(value, ', ')) AS hc FROM schema_sidecars)
SELECT l.file_path, TRY_CAST(CASE WHEN string_split(l.value, ', ')[1] <> 'null' THEN string_split(l.value, ', ')[1] END AS BIGINT) AS msg_id
FROM l JOIN s ON l.sp = s.sp WHERE len(string_split(l.value, ', ')) = s.hc
"""


def lake_current_view(lines: DataFrame, sidecars: DataFrame, table: str) -> DataFrame:
    """One row per key of a table's parsed rows: the line of the highest-counter file (greatest text on ties)."""
    parsed, _ = lake_readback(lines, sidecars, table)
    p = path_parts(F.col("file_path"))
    first = F.col("fields").getItem(0)
    rows = parsed.select(
        F.when(first.rlike(r"^-?[0-9]+$"), first.try_cast("bigint")).alias("msg_id"),
        p["counter"].alias("counter"),
        F.array_join(F.col("fields"), LINE_SEP, "null").alias("value"))
    best = rows.where(F.col("msg_id").isNotNull()).groupBy("msg_id").agg(
        F.max(F.struct("counter", "value")).alias("_w"))
    return best.select("msg_id", F.col("_w.counter").alias("counter"), F.col("_w.value").alias("value"))


LAKE_CURRENT_VIEW_SQL = rf"""
WITH l AS (SELECT file_path, value,
                  regexp_extract(file_path, {_PATH_RE}, 1) || 'schemas/' ||
                  regexp_extract(file_path, {_PATH_RE}, 2) || regexp_extract(file_path, {_PATH_RE}, 5) AS sp,
                  CAST(regexp_extract(file_path, {_PATH_RE}, 6) AS BIGINT) AS counter
           FROM lake_lines WHERE regexp_matches(file_path, {_PATH_RE})
             AND regexp_extract(file_path, {_PATH_RE}, 5) = '{MAIN_TABLE}'),
s AS (SELECT file_path AS sp, len(string_split(value, ', ')) AS hc FROM schema_sidecars),
p AS (SELECT TRY_CAST(string_split(l.value, ', ')[1] AS BIGINT) AS msg_id, l.counter, l.value
      FROM l JOIN s ON l.sp = s.sp WHERE len(string_split(l.value, ', ')) = s.hc),
r AS (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY counter DESC, value DESC) AS rn
      FROM p WHERE msg_id IS NOT NULL)
SELECT msg_id, counter, value FROM r WHERE rn = 1
"""


def write_version(df: DataFrame, table: str) -> str:
    """Writes ``df`` as a new version folder of ``table``; readers take the newest complete one."""
    import time
    import uuid
    path = f"{table.rstrip('/')}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest_version(spark: SparkSession, table: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = sorted(s.getPath().toString() for s in fs.listStatus(root)
                  if s.getPath().getName().startswith("v-")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    return spark.read.parquet(done[-1])


def lake_current_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged current table of the main feed table, written as a new version and read back."""
    view = lake_current_view(_lines(spark, tables_dir), _sidecars(spark, tables_dir), MAIN_TABLE)
    table = fresh_dir(spark, "current_view")
    write_version(view, table)
    return read_latest_version(spark, table)


def compact_feed_history(lines: DataFrame, table: str, path: str) -> DataFrame:
    """Rewrites a table's run files as one Parquet table partitioned by IST run date; returns it read back."""
    p = path_parts(F.col("file_path"))
    rows = lines.where(is_data_path(F.col("file_path"))).select(
        p["table_name"].alias("_t"), p["run_date"].alias("run_date"), p["counter"].alias("counter"),
        "value").where(F.col("_t") == table).drop("_t")
    # One task per day, but a large day is split over as many as its size needs.
    rows.hint("rebalance", "run_date").write.mode("errorifexists").partitionBy("run_date").parquet(path)
    return rows.sparkSession.read.parquet(path).select("run_date", "counter", "value")


def compact_feed_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compact_feed_history(_lines(spark, tables_dir), MAIN_TABLE, fresh_dir(spark, "compacted"))


COMPACT_FEED_HISTORY_SQL = rf"""
SELECT CAST(strptime(regexp_extract(file_path, {_PATH_RE}, 3), '%Y.%m.%d') AS DATE) AS run_date,
       CAST(regexp_extract(file_path, {_PATH_RE}, 6) AS BIGINT) AS counter, value
FROM lake_lines WHERE regexp_matches(file_path, {_PATH_RE})
  AND regexp_extract(file_path, {_PATH_RE}, 5) = '{MAIN_TABLE}'
"""


def load_volume_forecast(lines: DataFrame) -> DataFrame:
    """Per table: least-squares line of lines per run over run number, and the next run's prediction."""
    pts = lake_file_index(lines).select("table_name", (F.col("counter") % 100000).cast("double").alias("x"),
                                        F.col("n_lines").cast("double").alias("y"))
    g = pts.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_runs"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.count_distinct("x").alias("dx"), F.max("x").alias("mx"))
    n = F.col("n_runs").cast("double")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    ok = (F.col("n_runs") >= 3) & (F.col("dx") > 1)
    slope = F.when(ok, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    intercept = F.when(ok, (F.col("sy") - slope * F.col("sx")) / n)
    return g.select("table_name", "n_runs", slope.alias("slope"), intercept.alias("intercept"),
                    (intercept + slope * (F.col("mx") + 1)).alias("next_lines"))


LOAD_VOLUME_FORECAST_SQL = f"""
WITH p AS (SELECT table_name, CAST(counter % 100000 AS DOUBLE) AS x, CAST(n_lines AS DOUBLE) AS y
           FROM ({LAKE_FILE_INDEX_SQL})),
g AS (SELECT table_name, count(*) AS n, count(DISTINCT x) AS dx, regr_slope(y, x) AS b,
             regr_intercept(y, x) AS a, max(x) AS mx FROM p GROUP BY table_name)
SELECT table_name, n AS n_runs, CASE WHEN n >= 3 AND dx > 1 THEN b END AS slope,
       CASE WHEN n >= 3 AND dx > 1 THEN a END AS intercept,
       CASE WHEN n >= 3 AND dx > 1 THEN a + b * (mx + 1) END AS next_lines
FROM g
"""


def load_volume_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_volume_forecast(_lines(spark, tables_dir))
