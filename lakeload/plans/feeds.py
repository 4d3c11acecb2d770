"""Reports over feed settings and saved state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.feed import problem_codes, reasons_column
from lakeload.operators.audit import metadata_overlay
from lakeload.plans.common import small_side
from lakeload.sources.tables import SETTINGS_TABLE, read_table


def _settings(spark, tables_dir):
    return read_table(spark, tables_dir, SETTINGS_TABLE)


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "plant_messages")


def source_counts(messages: DataFrame, table_col: str = "source_table") -> DataFrame:
    """Rows per source table (upper case), counted with a map-side partial aggregate."""
    return messages.groupBy(F.upper(F.col(table_col)).alias("_t")).agg(F.count(F.lit(1)).alias("_n"))


def feed_backlog(settings: DataFrame, messages: DataFrame) -> DataFrame:
    """Per feed with table_type exactly 'append': source rows, offset, pending rows, shrunk."""
    feeds = settings.where(F.col("table_type") == "append").select(
        "feed", F.upper("table_name").alias("_t"), "starting_point", "output_folder")
    j = feeds.join(source_counts(messages), "_t", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return j.select(
        "feed", n.alias("source_rows"), "starting_point",
        F.greatest(n - F.col("starting_point"), F.lit(0)).cast("bigint").alias("pending"),
        (n < F.col("starting_point")).alias("shrunk"), "output_folder",
    )


FEED_BACKLOG_SQL = """
SELECT f.feed, coalesce(c.n, 0) AS source_rows, f.starting_point,
       greatest(coalesce(c.n, 0) - f.starting_point, 0) AS pending,
       coalesce(c.n, 0) < f.starting_point AS shrunk
FROM feed_settings f
LEFT JOIN (SELECT upper(source_table) AS t, count(*) AS n FROM plant_messages GROUP BY 1) c
  ON upper(f.table_name) = c.t
WHERE f.table_type = 'append'
"""


def feed_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_backlog(_settings(spark, tables_dir), _messages(spark, tables_dir)).drop("output_folder")


def backlog_by_folder(settings: DataFrame, messages: DataFrame) -> DataFrame:
    """Pending rows of append feeds summed per output folder."""
    return feed_backlog(settings, messages).groupBy("output_folder").agg(
        F.count(F.lit(1)).alias("n_feeds"),
        F.sum("pending").cast("bigint").alias("total_pending"),
        F.count_if("shrunk").alias("n_shrunk"),
        F.max("pending").cast("bigint").alias("max_pending"),
    )


BACKLOG_BY_FOLDER_SQL = f"""
SELECT output_folder, count(*) AS n_feeds, sum(pending) AS total_pending,
       count(*) FILTER (WHERE shrunk) AS n_shrunk, max(pending) AS max_pending
FROM (SELECT f.output_folder, greatest(coalesce(c.n, 0) - f.starting_point, 0) AS pending,
             coalesce(c.n, 0) < f.starting_point AS shrunk
      FROM feed_settings f
      LEFT JOIN (SELECT upper(source_table) AS t, count(*) AS n FROM plant_messages GROUP BY 1) c
        ON upper(f.table_name) = c.t
      WHERE f.table_type = 'append')
GROUP BY output_folder
"""


def backlog_by_folder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog_by_folder(_settings(spark, tables_dir), _messages(spark, tables_dir))


def approx_feed_backlog(settings: DataFrame, messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Pending rows estimated from HyperLogLog distinct key counts per source table."""
    keys = messages.groupBy(F.upper("source_table").alias("_t")).agg(
        F.approx_count_distinct("msg_id", rsd).alias("_k"))
    feeds = settings.where(F.col("table_type") == "append").select(
        "feed", F.upper("table_name").alias("_t"), "starting_point")
    k = F.coalesce(F.col("_k"), F.lit(0)).cast("bigint")
    return feeds.join(keys, "_t", "left").select(
        "feed", k.alias("source_keys"),
        F.greatest(k - F.col("starting_point"), F.lit(0)).cast("bigint").alias("pending_estimate"))


def approx_feed_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_feed_backlog(_settings(spark, tables_dir), _messages(spark, tables_dir))


def lagging_feeds(settings: DataFrame) -> DataFrame:
    """Per folder, the feeds at the lowest counter above 1, and how many of those run."""
    started = settings.where(F.col("counter") > 1)
    per_folder = started.groupBy("output_folder").agg(
        F.min("counter").alias("_m"),
        F.count_if(F.coalesce(F.col("running"), F.lit(False))).alias("running_in_folder"))
    return started.join(per_folder, "output_folder").where(F.col("counter") == F.col("_m")).select(
        "output_folder", "feed", "counter", "running", "running_in_folder")


LAGGING_FEEDS_SQL = """
WITH started AS (SELECT * FROM feed_settings WHERE counter > 1),
     f AS (SELECT output_folder, min(counter) AS m,
                  count(*) FILTER (WHERE coalesce(running, false)) AS running_in_folder
           FROM started GROUP BY output_folder)
SELECT s.output_folder, s.feed, s.counter, s.running, f.running_in_folder
FROM started s JOIN f ON s.output_folder = f.output_folder AND s.counter = f.m
"""


def lagging_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lagging_feeds(_settings(spark, tables_dir))


LAUNCH_FOLDER = "CAST/"
MAX_RUNNING = 10


def due_feeds(settings: DataFrame, max_running: int = MAX_RUNNING) -> DataFrame:
    """Per folder, the feeds to start next: lowest counter above 1, up to ``max_running`` running."""
    lag = lagging_feeds(settings)
    cand = lag.where(~F.coalesce(F.col("running"), F.lit(False)))
    w = Window.partitionBy("output_folder").orderBy("feed")
    return cand.select(
        "output_folder", "feed", "counter", F.row_number().over(w).cast("int").alias("launch_order"),
        "running_in_folder",
    ).where(F.col("launch_order") <= F.greatest(F.lit(max_running) - F.col("running_in_folder"), F.lit(0))
            ).drop("running_in_folder")


def launch_round(settings: DataFrame, folder: str, max_running: int = MAX_RUNNING) -> DataFrame:
    """The feeds of ``folder`` to start next."""
    return due_feeds(settings.where(F.col("output_folder") == folder), max_running).drop("output_folder")


LAUNCH_ROUND_SQL = f"""
WITH started AS (SELECT * FROM feed_settings WHERE counter > 1 AND output_folder = '{LAUNCH_FOLDER}'),
     f AS (SELECT min(counter) AS m, count(*) FILTER (WHERE coalesce(running, false)) AS r FROM started),
     c AS (SELECT s.feed, s.counter, row_number() OVER (ORDER BY s.feed) AS launch_order, f.r
           FROM started s, f WHERE s.counter = f.m AND NOT coalesce(s.running, false))
SELECT feed, counter, CAST(launch_order AS INTEGER) AS launch_order FROM c
WHERE launch_order <= greatest({MAX_RUNNING} - r, 0)
"""


def launch_round_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return launch_round(_settings(spark, tables_dir), LAUNCH_FOLDER)


def folder_summary(settings: DataFrame) -> DataFrame:
    return settings.groupBy("output_folder").agg(
        F.count(F.lit(1)).alias("n_feeds"),
        F.count_if(F.coalesce(F.col("running"), F.lit(False))).alias("n_running"),
        F.count_if(F.col("counter") == 1).alias("n_never_run"),
        F.min("counter").alias("min_counter"), F.max("counter").alias("max_counter"),
        F.sum("starting_point").cast("bigint").alias("total_starting_point"),
    )


FOLDER_SUMMARY_SQL = """
SELECT output_folder, count(*) AS n_feeds,
       count(*) FILTER (WHERE running) AS n_running,
       count(*) FILTER (WHERE counter = 1) AS n_never_run,
       min(counter) AS min_counter, max(counter) AS max_counter,
       sum(starting_point) AS total_starting_point
FROM feed_settings GROUP BY output_folder
"""


def folder_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folder_summary(_settings(spark, tables_dir))


def shared_source_feeds(settings: DataFrame) -> DataFrame:
    """Source tables loaded by two or more feeds."""
    g = settings.groupBy(
        F.upper(F.trim("table_schema")).alias("table_schema"),
        F.upper(F.trim("table_name")).alias("table_name"),
    ).agg(F.count(F.lit(1)).alias("n_feeds"), F.array_sort(F.collect_list("feed")).alias("feeds"))
    return g.where(F.col("n_feeds") >= 2)


SHARED_SOURCE_FEEDS_SQL = """
SELECT upper(trim(table_schema)) AS table_schema, upper(trim(table_name)) AS table_name,
       count(*) AS n_feeds, list_sort(list(feed)) AS feeds
FROM feed_settings GROUP BY 1, 2 HAVING count(*) >= 2
"""


def shared_source_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_source_feeds(_settings(spark, tables_dir))


def validate_feed_settings(settings: DataFrame) -> DataFrame:
    """Feeds with at least one problem and their sorted reason codes."""
    v = settings.select("feed", reasons_column(problem_codes()).alias("reasons"))
    return v.where(F.size("reasons") > 0)


def clean_feeds(settings: DataFrame) -> DataFrame:
    """The settings rows without any problem, the ones loads may take."""
    return settings.where(F.size(reasons_column(problem_codes())) == 0)


VALIDATE_FEED_SETTINGS_SQL = r"""
SELECT * FROM (SELECT feed, list_sort(list_filter([
    CASE WHEN table_type IS NULL OR table_type NOT IN ('append', 'update') THEN 'bad_table_type' END,
    CASE WHEN key_column IS NULL THEN 'null_key_column' END,
    CASE WHEN root IS NULL OR NOT ends_with(root, '/') THEN 'root_slash' END,
    CASE WHEN output_folder IS NULL OR NOT ends_with(output_folder, '/') THEN 'folder_slash' END,
    CASE WHEN coalesce(trim(url) <> '', false)
          AND (from_date IS NULL OR NOT regexp_full_match(trim(from_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
               OR try_strptime(trim(from_date), '%m/%d/%Y') IS NULL) THEN 'bad_from_date' END,
    CASE WHEN coalesce(trim(url) <> '', false) AND ts_column IS NULL THEN 'no_ts_column' END,
    CASE WHEN NOT coalesce(regexp_full_match(table_schema, '[A-Za-z0-9_]+')
                           AND regexp_full_match(table_name, '[A-Za-z0-9_]+'), false) THEN 'bad_name' END,
    CASE WHEN feed <> trim(feed) THEN 'padded_key' END,
    CASE WHEN db_password IS NULL THEN 'no_password' END,
    CASE WHEN coalesce(counter < 1 OR starting_point < 0, true) THEN 'bad_counter' END
  ], lambda x: x IS NOT NULL)) AS reasons
FROM feed_settings) WHERE len(reasons) > 0
"""


def validate_feed_settings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reasons per problem feed; the quarantined feeds are also written apart."""
    from lakeload.session import fresh_dir
    bad = validate_feed_settings(_settings(spark, tables_dir))
    path = fresh_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def metadata_overlay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metadata_overlay(_settings(spark, tables_dir))


def feed_state_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed state written to a fresh state store, as read back."""
    from lakeload.operators.state import STATE_COLUMNS, StateStore
    from lakeload.session import fresh_dir
    store = StateStore(spark, fresh_dir(spark, "feed_state"))
    store.initialise(_settings(spark, tables_dir))
    return store.current().select(*STATE_COLUMNS)


FEED_STATE_TABLE_SQL = r"""
SELECT trim(feed) AS feed, output_folder, table_type, counter, starting_point,
       CASE WHEN regexp_full_match(trim(from_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(from_date), '%m/%d/%Y') AS DATE) END AS from_date,
       high_key, coalesce(running, false) AS running, CAST(1 AS BIGINT) AS version
FROM feed_settings
"""


def late_key_arrivals(settings: DataFrame, messages: DataFrame, cutoff) -> DataFrame:
    """Rows an increment by key misses: key <= saved high key, inserted after ``cutoff``."""
    from lakeload.functions.times import ntz_literal
    feeds = small_side(settings.where(F.col("high_key").isNotNull()).select(
        "feed", F.upper("table_name").alias("_t"), "high_key"))
    rows = messages.where(F.col("logged_at") > ntz_literal(cutoff)).select(
        F.upper("source_table").alias("_t"), "msg_id", "logged_at")
    return rows.join(feeds, "_t").where(F.col("msg_id") <= F.col("high_key")).select(
        "feed", "msg_id", "logged_at")


def late_key_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_key_arrivals(_settings(spark, tables_dir), _messages(spark, tables_dir), LATE_CUTOFF)


LATE_CUTOFF = dt.datetime(2024, 3, 15)

LATE_KEY_ARRIVALS_SQL = """
SELECT f.feed, p.msg_id, p.logged_at
FROM feed_settings f JOIN plant_messages p ON upper(p.source_table) = upper(f.table_name)
WHERE f.high_key IS NOT NULL AND p.msg_id <= f.high_key
  AND p.logged_at > TIMESTAMP '2024-03-15 00:00:00'
"""
