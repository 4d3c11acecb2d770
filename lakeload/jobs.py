"""Ready-to-run jobs over a folder of tables, one per operator.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder, runs its operator with the parameters below, and returns a
DataFrame. Jobs that write (exports, loads, audit, state) write under a new
folder inside the session's shared checkpoint folder and return what they
committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.feed import blocking_codes, find_feed, load_mode_column, reasons_column
from lakeload.operators.load import (ALL_FEEDS_SCHEMA, RESULT_SCHEMA, LoadContext, run_all_feeds,
                                     run_load)
from lakeload.plans.feeds import feed_backlog
from lakeload.operators.export import Lake, export_run, export_schema, read_csv, render_csv
from lakeload.operators.audit_tables import AuditTables
from lakeload.operators.batches import backfill_feed, catch_up_in_batches
from lakeload.operators.extract import (count_rows, date_window_extract, key_quantiles, keyset_extract,
                                        offset_boundary, offset_extract, partition_bounds,
                                        snapshot_extract)
from lakeload.functions.render import render_lines
from lakeload.operators.rounds import run_launch_round
from lakeload.operators.state import latest_versions
from lakeload.operators.tables import BatchTable
from lakeload.operators.upkeep import convert_offsets_to_keys
from lakeload.session import fresh_dir
from lakeload.streaming.ingest import stream_load, stream_runs
from lakeload.streaming.landing import (audit_counts, hourly_counts, stream_audit_counts, stream_dedup,
                                        stream_hourly_counts)
from lakeload.sources.tables import SETTINGS_TABLE, plant_catalog, read_table

# Launch time used by the jobs: 18:30 UTC on 31 March 2024, which is midnight
# on 1 April in IST, so a missed zone conversion shows in every path.
RUN_TS = dt.datetime(2024, 3, 31, 18, 30)
MAIN_FEED = "PLANTB.L2L3.IF_CAST_STATUS_001"
MAIN_TABLE = "IF_CAST_STATUS_001"
OFFSET = 1000
KEYSET_AFTER, KEYSET_UPTO = 10_000, 40_000
WINDOW_FROM = dt.date(2024, 1, 21)
WINDOW_RUN_TS = dt.datetime(2024, 2, 15, 20, 0)
EXPORT_ABOVE_KEY = 20_000

EXTRACT_COLUMNS = ["msg_id", "source_table", "logged_at", "status", "payload"]


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "plant_messages")


def snapshot_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grade_master row (an update feed's snapshot)."""
    return snapshot_extract(read_table(spark, tables_dir, "grade_master"), offset=500)


SNAPSHOT_EXTRACT_SQL = "SELECT * FROM grade_master"


def offset_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of IF_CAST_STATUS_001 beyond the first OFFSET by ascending msg_id."""
    src = plant_catalog(spark, tables_dir).rows(MAIN_TABLE)
    return offset_extract(src, "msg_id", OFFSET).select(*EXTRACT_COLUMNS)


def keyset_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """plant_messages rows with KEYSET_AFTER < msg_id <= KEYSET_UPTO."""
    return keyset_extract(_messages(spark, tables_dir), "msg_id", KEYSET_AFTER, KEYSET_UPTO).select(
        *EXTRACT_COLUMNS)


KEYSET_EXTRACT_SQL = f"""
SELECT msg_id, source_table, logged_at, status, payload FROM plant_messages
WHERE msg_id > {KEYSET_AFTER} AND msg_id <= {KEYSET_UPTO}
"""


def date_window_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dispatch_notes rows from 21 January (IST) through the IST day of WINDOW_RUN_TS."""
    return date_window_extract(read_table(spark, tables_dir, "dispatch_notes"), "dispatched_at",
                               WINDOW_FROM, WINDOW_RUN_TS)


# 21 Jan 00:00 IST is 20 Jan 18:30 UTC; the run (15 Feb 20:00 UTC) is 16 Feb in
# IST, so the window ends at 17 Feb 00:00 IST = 16 Feb 18:30 UTC.
DATE_WINDOW_EXTRACT_SQL = """
SELECT * FROM dispatch_notes
WHERE dispatched_at >= TIMESTAMP '2024-01-20 18:30:00'
  AND dispatched_at <  TIMESTAMP '2024-02-16 18:30:00'
"""


def count_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_rows(_messages(spark, tables_dir))


COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM plant_messages"


def render_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render_lines(_messages(spark, tables_dir))


RENDER_LINES_SQL = """
SELECT concat_ws(', ', coalesce(CAST(msg_id AS VARCHAR), 'null'), coalesce(source_table, 'null'),
       coalesce(CAST(logged_at AS VARCHAR), 'null'), coalesce(CAST(sent_at AS VARCHAR), 'null'),
       coalesce(unit_code, 'null'), coalesce(heat_no, 'null'), coalesce(msg_type, 'null'),
       coalesce(status, 'null'), coalesce(payload, 'null'), coalesce(crc, 'null'),
       coalesce(CAST(temp_c AS VARCHAR), 'null'), coalesce(CAST(weight_kg AS VARCHAR), 'null'),
       coalesce(note, 'null')) AS value
FROM plant_messages
"""


def render_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """plant_messages written as quoted CSV and read back with the same types."""
    src = _messages(spark, tables_dir)
    path = fresh_dir(spark, "render_csv")
    render_csv(src, path)
    return read_csv(spark, path, src.schema).select("msg_id", "source_table", "logged_at", "payload",
                                                    "note")


RENDER_CSV_SQL = "SELECT msg_id, source_table, logged_at, payload, note FROM plant_messages"


def export_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the main feed's rows above EXPORT_ABOVE_KEY as its next run; path and count."""
    settings = read_table(spark, tables_dir, SETTINGS_TABLE)
    feed, _ = find_feed(settings, MAIN_FEED)
    rows = plant_catalog(spark, tables_dir).rows(feed.table_name).where(
        F.col("msg_id") > EXPORT_ABOVE_KEY)
    lake = Lake({feed.root: fresh_dir(spark, "export_run") + "/lake/"})
    path = feed.data_path(feed.counter, RUN_TS)
    n = export_run(rows, lake.physical(path), "text")
    return spark.createDataFrame([(path, n)], "path string, row_count bigint")


EXPORT_RUN_SQL = f"""
SELECT root || output_folder || '2024.04.01/00/' || table_name || '-' || CAST(counter AS VARCHAR) AS path,
       (SELECT count(*) FROM plant_messages
        WHERE upper(source_table) = '{MAIN_TABLE}' AND msg_id > {EXPORT_ABOVE_KEY}) AS row_count
FROM feed_settings WHERE trim(feed) = '{MAIN_FEED}'
"""


def export_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the main feed's sidecar from its rows' schema; path, header, column count."""
    settings = read_table(spark, tables_dir, SETTINGS_TABLE)
    feed, _ = find_feed(settings, MAIN_FEED)
    rows = plant_catalog(spark, tables_dir).rows(feed.table_name)
    lake = Lake({feed.root: fresh_dir(spark, "export_schema") + "/lake/"})
    header = export_schema(spark, rows.schema, lake.physical(feed.sidecar_path))
    return spark.createDataFrame([(feed.sidecar_path, header, len(rows.columns))],
                                 "path string, header string, n_columns int")


# ---------------------------------------------------------------- feed loads

LAKE_SCHEME = "lake://"
SNAPSHOT_FEED = "PLANTA.QMS.GRADE_MASTER"
KEYLESS_FEED = "PLANTB.L2L3.IF_CAST_COIL_141"
DATE_FEED = "PLANTA.L2L3.IF_CAST_COIL_059"


def load_context(spark: SparkSession, tables_dir: str, name: str) -> LoadContext:
    """A load context over the folder's settings and sources, writing to a fresh work folder."""
    settings = read_table(spark, tables_dir, SETTINGS_TABLE)
    return LoadContext.create(spark, settings, plant_catalog(spark, tables_dir),
                              fresh_dir(spark, name), lake_prefix=LAKE_SCHEME)


def _result_frame(spark: SparkSession, results) -> DataFrame:
    return spark.createDataFrame([r.as_tuple() for r in results], RESULT_SCHEMA)


def run_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run of the main feed at RUN_TS: its result row."""
    ctx = load_context(spark, tables_dir, "run_load")
    return _result_frame(spark, [run_load(ctx, MAIN_FEED, RUN_TS)])


def _offset_feed(settings: DataFrame, messages: DataFrame) -> str:
    """The offset feed with the most pending rows beyond a non-zero offset (else the main feed)."""
    b = feed_backlog(settings.where(load_mode_column() == "offset"), messages)
    top = (b.where((F.col("starting_point") > 0) & (F.col("pending") > 0))
           .orderBy(F.desc("pending"), "feed").select("feed").take(1))
    return top[0]["feed"] if top else MAIN_FEED


def feed_of_mode(settings: DataFrame, messages: DataFrame, mode: str, usual: str) -> str:
    """The feed ``usual`` if the settings have it, else the feed with the most messages that loads in ``mode`` and can run."""
    key = F.trim("feed")
    if settings.where(key == usual).take(1):
        return usual
    rows = messages.groupBy(F.upper("source_table").alias("_t")).agg(F.count("*").alias("_n"))
    fit = settings.where((load_mode_column() == mode) & (F.size(reasons_column(blocking_codes())) == 0))
    top = fit.join(rows, F.upper(F.trim("table_name")) == F.col("_t"), "left").orderBy(F.desc_nulls_last("_n"), key).select(key.alias("feed")).take(1)
    if not top:
        raise KeyError(f"no feed that loads by {mode}")
    return top[0]["feed"]


def run_load_offset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs an offset feed and returns the exported increment's rows."""
    ctx = load_context(spark, tables_dir, "run_load_offset")
    feed = _offset_feed(ctx.settings, _messages(spark, tables_dir))
    return run_load(ctx, feed, RUN_TS).rows


def run_load_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the grade_master snapshot feed; each exported row as its line."""
    ctx = load_context(spark, tables_dir, "run_load_snapshot")
    return render_lines(run_load(ctx, SNAPSHOT_FEED, RUN_TS).rows).withColumnRenamed("value", "row")


def run_load_keyless_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs a keyless append feed: the whole table, offset grown by its row count."""
    ctx = load_context(spark, tables_dir, "run_load_keyless")
    r = run_load(ctx, feed_of_mode(ctx.settings, _messages(spark, tables_dir), "keyless", KEYLESS_FEED), RUN_TS)
    return spark.createDataFrame([(r.feed, r.counter, r.row_count, r.new_counter, r.new_starting_point)],
                                 "feed string, counter bigint, row_count bigint, new_counter bigint, "
                                 "new_starting_point bigint")


def run_load_date_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs a date-cursor feed; each exported row as its line."""
    ctx = load_context(spark, tables_dir, "run_load_date_window")
    feed = feed_of_mode(ctx.settings, _messages(spark, tables_dir), "date", DATE_FEED)
    return render_lines(run_load(ctx, feed, RUN_TS).rows).withColumnRenamed("value", "row")


def run_load_keyset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the main feed by saved high key (first load: no lower bound); rows as lines."""
    ctx = load_context(spark, tables_dir, "run_load_keyset")
    return render_lines(run_load(ctx, MAIN_FEED, RUN_TS, mode="key").rows).withColumnRenamed("value", "row")


def run_all_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed once at RUN_TS: loaded or rejected, with its result."""
    ctx = load_context(spark, tables_dir, "run_all_feeds")
    return spark.createDataFrame(run_all_feeds(ctx, RUN_TS), ALL_FEEDS_SCHEMA)


# ---------------------------------------------------------------- key planning

BOUNDARY_RANK = 1000
PARTITIONS = 16


def offset_boundary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key at ascending rank BOUNDARY_RANK of the main table, found without a global sort."""
    src = plant_catalog(spark, tables_dir).rows(MAIN_TABLE)
    n, b = offset_boundary(src, "msg_id", BOUNDARY_RANK)
    return spark.createDataFrame([(MAIN_TABLE, BOUNDARY_RANK, n, b)],
                                 "source_table string, k bigint, n_rows bigint, boundary_key bigint")


OFFSET_BOUNDARY_SQL = f"""
SELECT '{MAIN_TABLE}' AS source_table, CAST({BOUNDARY_RANK} AS BIGINT) AS k,
       (SELECT count(*) FROM plant_messages WHERE source_table = '{MAIN_TABLE}') AS n_rows,
       (SELECT msg_id FROM plant_messages WHERE source_table = '{MAIN_TABLE}'
        ORDER BY msg_id LIMIT 1 OFFSET {BOUNDARY_RANK - 1}) AS boundary_key
"""


def partition_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PARTITIONS key ranges of about equal row counts over all of plant_messages."""
    ranges = partition_bounds(_messages(spark, tables_dir), "msg_id", PARTITIONS)
    return spark.createDataFrame([(i + 1, lo, hi) for i, (lo, hi) in enumerate(ranges)],
                                 "range_id int, lower bigint, upper bigint")


def key_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_quantiles(_messages(spark, tables_dir), "source_table", "msg_id")


# ---------------------------------------------------------------- batched loads

CATCH_UP_BATCH = 500


def catch_up_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works off the main feed's backlog in runs of at most CATCH_UP_BATCH rows."""
    ctx = load_context(spark, tables_dir, "catch_up")
    runs = catch_up_in_batches(ctx, MAIN_FEED, CATCH_UP_BATCH, RUN_TS)
    return spark.createDataFrame(runs, "counter bigint, row_count bigint, first_key bigint, last_key bigint")


def backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reloads the main feed's whole history as runs over PARTITIONS key ranges."""
    ctx = load_context(spark, tables_dir, "backfill")
    runs = backfill_feed(ctx, MAIN_FEED, PARTITIONS, RUN_TS)
    return spark.createDataFrame(runs, "counter bigint, row_count bigint")


# ---------------------------------------------------------------- streams


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None):
    """A file stream over one table of the folder, a single file or a folder of part files."""
    schema = read_table(spark, tables_dir, name).schema
    r = spark.readStream.schema(schema)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        tables_dir = str(path)
    else:
        r = r.option("pathGlobFilter", f"{name}.parquet")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", str(files_per_batch))
    return r.parquet(tables_dir)


def stream_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the main feed's source rows into the lake, one run per micro-batch."""
    ctx = load_context(spark, tables_dir, "stream_load")
    feed, _ = find_feed(ctx.settings, MAIN_FEED)
    src = table_stream(spark, tables_dir, "plant_messages").where(
        F.upper("source_table") == feed.table_name.strip().upper())
    q = stream_load(ctx, src, MAIN_FEED, f"{ctx.work}/checkpoint")
    q.awaitTermination()
    return stream_runs(ctx, MAIN_FEED)


def stream_dedup_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream_dedup")
    q = stream_dedup(table_stream(spark, tables_dir, "plant_messages"), f"{work}/landed", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/landed").select("msg_id", "source_table", "logged_at", "status", "crc")


STREAM_DEDUP_MESSAGES_SQL = """
SELECT msg_id, source_table, logged_at, status, crc FROM (SELECT DISTINCT * FROM plant_messages)
"""


def stream_audit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream_audit_counts")
    q = stream_audit_counts(table_stream(spark, tables_dir, "load_audit"), f"{work}/seen", f"{work}/checkpoint")
    q.awaitTermination()
    return audit_counts(spark, f"{work}/seen")


_RE = r"'^([A-Za-z][A-Za-z0-9+.\-]*://[^/]*/)(.*?)([0-9]{4}\.[0-9]{2}\.[0-9]{2})/([0-9]{2})/([^/]+)-([0-9]+)$'"
STREAM_AUDIT_COUNTS_SQL = rf"""
WITH a AS (SELECT filename, regexp_extract(filename, {_RE}, 2) AS folder,
                  CAST(try_strptime(trim(start_date), '%Y-%m-%d %H:%M:%S') AS DATE) AS day
           FROM load_audit WHERE regexp_matches(filename, {_RE})
             AND regexp_full_match(trim(start_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             AND try_strptime(trim(start_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL),
f AS (SELECT filename, min(folder) AS folder, min(day) AS day FROM a GROUP BY filename)
SELECT folder, day, count(*) AS n_runs FROM f GROUP BY 1, 2
"""


def stream_hourly_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream_hourly_counts")
    q = stream_hourly_counts(table_stream(spark, tables_dir, "plant_messages"), f"{work}/out",
                             f"{work}/checkpoint")
    q.awaitTermination()
    return hourly_counts(spark, f"{work}/out")


STREAM_HOURLY_COUNTS_SQL = """
SELECT upper(trim(unit_code)) AS unit, date_trunc('hour', sent_at) AS hour_start, count(*) AS n_rows
FROM plant_messages WHERE sent_at IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- state and audit tables

COMPACTED_STATE = ["feed", "version", "written_at", "counter", "starting_point", "from_date", "high_key", "running"]


def compact_state_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads states, intents and audit rows into tables of their own and compacts these; the states that are left."""
    work = fresh_dir(spark, "state-tables")
    tables = {}
    for name in ("state_log", "run_intents", "load_audit"):
        rows = read_table(spark, tables_dir, name)
        tables[name] = BatchTable(spark, f"{work}/{name}", rows.schema)
        tables[name].append(rows)
    tables["state_log"].compact(latest_versions)
    tables["run_intents"].compact()
    tables["load_audit"].compact()
    return tables["state_log"].read().select(*COMPACTED_STATE)


COMPACT_STATE_TABLES_SQL = """
SELECT trim(feed) AS feed, version, written_at, counter, starting_point, from_date, high_key, running FROM state_log
QUALIFY row_number() OVER (PARTITION BY trim(feed) ORDER BY version DESC, written_at DESC) = 1
"""


def deliver_audit_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every audit row in its feed's own audit table; the rows of all these tables."""
    audit, intents, settings = (read_table(spark, tables_dir, name) for name in ("load_audit", "run_intents", SETTINGS_TABLE))
    tables = AuditTables(spark, fresh_dir(spark, "audit-tables"), audit.schema)
    tables.deliver(audit, intents, settings)
    return tables.read().select("audit_dataset", "audit_table", "feed", "filename", "start_date", "end_date")


DELIVER_AUDIT_ROWS_SQL = """
WITH i AS (SELECT DISTINCT trim(feed) AS feed, filename FROM run_intents)
SELECT s.audit_dataset, s.audit_table, i.feed, a.filename, a.start_date, a.end_date
FROM load_audit a JOIN i USING (filename) JOIN feed_settings s ON trim(s.feed) = i.feed
QUALIFY row_number() OVER (PARTITION BY i.feed, a.filename ORDER BY a.end_date DESC NULLS LAST, a.load_date_time DESC) = 1
"""


def run_launch_round_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One launcher round at RUN_TS: the feeds that were due in each folder, and how their loads went."""
    ctx = load_context(spark, tables_dir, "launch-round")
    return spark.createDataFrame(run_launch_round(ctx, RUN_TS), (
        "output_folder string, feed string, counter bigint, status string, row_count bigint, new_counter bigint"))


def convert_offsets_to_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves every offset feed without a saved key to loads by key; what was saved for each."""
    ctx = load_context(spark, tables_dir, "offsets-to-keys")
    return spark.createDataFrame(convert_offsets_to_keys(ctx), (
        "feed string, starting_point bigint, source_rows bigint, status string, high_key bigint, repeated_rows bigint"))


CONVERT_OFFSETS_TO_KEYS_SQL = """
WITH f AS (SELECT trim(feed) AS feed, starting_point, upper(table_name) AS t FROM feed_settings
           WHERE table_type = 'append' AND key_column <> '' AND coalesce(trim(url), '') = '' AND high_key IS NULL),
k AS (SELECT upper(source_table) AS t, msg_id, sum(count(*)) OVER (PARTITION BY upper(source_table) ORDER BY msg_id) AS upto
      FROM plant_messages GROUP BY 1, 2),
r AS (SELECT f.feed, f.starting_point, coalesce(max(k.upto), 0) AS source_rows, max(k.msg_id) FILTER (k.upto <= f.starting_point) AS high_key,
             f.starting_point - coalesce(max(k.upto) FILTER (k.upto <= f.starting_point), 0) AS repeated_rows
      FROM f LEFT JOIN k USING (t) GROUP BY f.feed, f.starting_point)
SELECT feed, starting_point, source_rows::BIGINT, 'converted', high_key, repeated_rows::BIGINT FROM r WHERE source_rows >= starting_point
UNION ALL SELECT feed, starting_point, source_rows::BIGINT, 'shrunk', NULL, NULL FROM r WHERE source_rows < starting_point
"""
