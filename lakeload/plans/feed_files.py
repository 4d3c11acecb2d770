"""Jobs over the files that each feed wrote: the history of snapshots, and lost state.

A feed's files are the paths that its settings give: root, output folder, date
and hour, table name and run number, compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.feed import date_cursor
from lakeload.functions.render import line_key
from lakeload.operators.state import StateStore
from lakeload.session import fresh_dir
from lakeload.sources.tables import MESSAGES_TABLE, SETTINGS_TABLE, read_table

FEED_PATH = r"^(.*)([0-9]{4}\.[0-9]{2}\.[0-9]{2})/[0-9]{2}/([^/]+)-([0-9]+)$"


def _path_fields(path: Column) -> list[Column]:
    part = lambda i: F.regexp_extract(path, FEED_PATH, i)
    return [part(1).alias("prefix"), F.try_to_date(part(2), "yyyy.MM.dd").alias("run_date"), part(3).alias("table_name"),
            part(4).try_cast("bigint").alias("run")]


def _feed_prefix() -> Column:
    return F.concat("root", "output_folder")


def snapshot_history(lines: DataFrame, settings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(versions, lines without a key) of the snapshots of all ``update`` feeds.

    A version is an unbroken series of a feed's runs in which a key has the
    same line; ``to_run`` is the run that ended it, null while it lasts. Runs
    follow each other by number, whatever gaps the numbers have. Of several
    lines for a key in one run the greatest counts.
    """
    feeds = settings.where("table_type = 'update'").select(F.trim("feed").alias("feed"), _feed_prefix().alias("prefix"), "table_name")
    own = lines.select(*_path_fields(F.col("file_path")), "file_path", "value", line_key(F.col("value")).alias("key")).where(
        "run IS NOT NULL").join(feeds, ["prefix", "table_name"])
    order = Window.partitionBy("feed").orderBy("run")
    runs = own.select("feed", "run").distinct().select(
        "feed", "run", F.row_number().over(order).alias("place"), F.lead("run").over(order).alias("next_run"))
    best = own.where("key IS NOT NULL").groupBy("feed", "key", "run").agg(F.max("value").alias("value")).join(runs, ["feed", "run"])
    by_key = Window.partitionBy("feed", "key").orderBy("place")
    same = (F.lag("place").over(by_key) == F.col("place") - 1) & (F.lag("value").over(by_key) == F.col("value"))
    marked = best.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("starts").over(by_key))
    versions = marked.groupBy("feed", "key", "version").agg(
        F.min("run").alias("from_run"), F.max_by("next_run", "place").alias("to_run"), F.first("value").alias("value"))
    return versions.select("feed", "key", "from_run", "to_run", "value"), own.where("key IS NULL").select("feed", "file_path", "value")


def snapshot_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The history table of all snapshot feeds, read back; lines without a key are written beside it."""
    versions, keyless = snapshot_history(read_table(spark, folder, "lake_lines"), read_table(spark, folder, SETTINGS_TABLE))
    path = fresh_dir(spark, "snapshot-history")
    versions.write.parquet(f"{path}/versions")
    keyless.write.parquet(f"{path}/keyless")
    return spark.read.schema(versions.schema).parquet(f"{path}/versions")


_FILES_SQL = rf"""
SELECT regexp_extract(file_path, '{FEED_PATH}', 1) AS prefix, regexp_extract(file_path, '{FEED_PATH}', 3) AS table_name,
       TRY_CAST(regexp_extract(file_path, '{FEED_PATH}', 4) AS BIGINT) AS run,
       try_strptime(regexp_extract(file_path, '{FEED_PATH}', 2), '%Y.%m.%d')::DATE AS run_date, value,
       CASE WHEN regexp_full_match(string_split(value, ', ')[1], '-?[0-9]+') THEN TRY_CAST(string_split(value, ', ')[1] AS BIGINT) END AS key
"""

SNAPSHOT_HISTORY_SQL = f"""
WITH l AS (SELECT trim(f.feed) AS feed, x.* FROM ({_FILES_SQL} FROM lake_lines) x
           JOIN feed_settings f ON f.root || f.output_folder = x.prefix AND f.table_name = x.table_name
           WHERE f.table_type = 'update' AND run IS NOT NULL),
r AS (SELECT feed, run, lead(run) OVER (PARTITION BY feed ORDER BY run) AS next_run,
             lag(run) OVER (PARTITION BY feed ORDER BY run) AS last_run FROM (SELECT DISTINCT feed, run FROM l)),
b AS (SELECT feed, key, run, max(value) AS value FROM l WHERE key IS NOT NULL GROUP BY ALL),
s AS (SELECT b.*, r.next_run FROM b JOIN r USING (feed, run)
      LEFT JOIN b o ON o.feed = b.feed AND o.key = b.key AND o.run = r.last_run AND o.value = b.value WHERE o.feed IS NULL),
e AS (SELECT b.*, r.next_run FROM b JOIN r USING (feed, run)
      LEFT JOIN b o ON o.feed = b.feed AND o.key = b.key AND o.run = r.next_run AND o.value = b.value WHERE o.feed IS NULL)
SELECT s.feed, s.key, s.run AS from_run, arg_min(e.next_run, e.run) AS to_run, s.value
FROM s JOIN e ON e.feed = s.feed AND e.key = s.key AND e.run >= s.run GROUP BY s.feed, s.key, s.run, s.value
"""


def rebuild_feed_state(settings: DataFrame, messages: DataFrame, audit: DataFrame, lines: DataFrame) -> DataFrame:
    """Every feed's state as its audited runs and data files show it; saved state is not read.

    The next run follows the highest run number. Keyed feeds go on after the
    highest key in their files, with the source rows up to it as offset, and
    date feeds from the date of their newest run.
    """
    date_feed = date_cursor()
    feeds = settings.select(
        F.trim("feed").alias("feed"), _feed_prefix().alias("prefix"), "table_name", date_feed.alias("dated"),
        (F.coalesce((F.col("table_type") == "append") & (F.col("key_column") != ""), F.lit(False)) & ~date_feed).alias("keyed"))
    exported = lines.groupBy("file_path").agg(F.max(line_key(F.col("value"))).alias("key"))
    files = exported.unionByName(audit.select(F.col("filename").alias("file_path"), F.lit(None).cast("bigint").alias("key")))
    runs = files.select(*_path_fields(F.col("file_path")), "key").where("run IS NOT NULL").groupBy("prefix", "table_name").agg(
        F.max("run").alias("run"), F.max(F.struct("run", "run_date")).alias("newest"), F.max("key").alias("key"))
    found = feeds.join(runs, ["prefix", "table_name"], "left").select(
        "feed", "table_name", F.coalesce(F.col("run") + 1, F.lit(1)).cast("bigint").alias("counter"),
        F.when(F.col("dated"), F.col("newest.run_date")).alias("from_date"), F.when(F.col("keyed"), F.col("key")).alias("high_key"))
    keyed = found.where("high_key IS NOT NULL").select("feed", "high_key", F.upper("table_name").alias("source"))
    passed = messages.select(F.upper("source_table").alias("source"), "msg_id").join(keyed, "source").where(
        "msg_id <= high_key").groupBy("feed").agg(F.count(F.lit(1)).alias("rows"))
    return found.join(passed, "feed", "left").select(
        "feed", "counter", F.coalesce("rows", F.lit(0)).cast("bigint").alias("starting_point"), "from_date", "high_key",
        F.lit(False).alias("running"))


def save_rebuilt_state(store: StateStore, rebuilt: DataFrame) -> None:
    """Append ``rebuilt`` as the newest version of each feed's state."""
    kept = store.current().select("feed", "output_folder", "table_type", "date_cursor", (F.col("version") + 1).alias("version"))
    store.save(kept.join(rebuilt, "feed"))


def rebuild_feed_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rebuilt state of all feeds, saved to a new state store and read back as its current state."""
    settings = read_table(spark, folder, SETTINGS_TABLE)
    store = StateStore(spark, fresh_dir(spark, "rebuilt-state"))
    store.initialise(settings)
    save_rebuilt_state(store, rebuild_feed_state(
        settings, read_table(spark, folder, MESSAGES_TABLE), read_table(spark, folder, "load_audit"), read_table(spark, folder, "lake_lines")))
    return store.current().select("feed", "counter", "starting_point", "from_date", "high_key", "running")


REBUILD_FEED_STATE_SQL = f"""
WITH x AS ({_FILES_SQL} FROM (SELECT file_path, value FROM lake_lines UNION ALL SELECT filename, NULL FROM load_audit)),
f AS (SELECT trim(feed) AS feed, root || output_folder AS prefix, table_name, coalesce(trim(url), '') <> '' AS dated,
             coalesce(table_type = 'append' AND key_column <> '', false) AND coalesce(trim(url), '') = '' AS keyed FROM feed_settings),
g AS (SELECT f.feed, f.table_name, f.dated, max(x.run) AS run, max(CASE WHEN f.keyed THEN x.key END) AS high_key
      FROM f LEFT JOIN x ON x.prefix = f.prefix AND x.table_name = f.table_name AND x.run IS NOT NULL GROUP BY ALL)
SELECT g.feed, coalesce(g.run + 1, 1) AS counter,
       (SELECT count(*) FROM plant_messages m WHERE upper(m.source_table) = upper(g.table_name) AND m.msg_id <= g.high_key) AS starting_point,
       CASE WHEN g.dated THEN (SELECT max(x.run_date) FROM x JOIN f ON x.prefix = f.prefix AND x.table_name = f.table_name
                               WHERE f.feed = g.feed AND x.run = g.run) END AS from_date,
       g.high_key, false AS running FROM g
"""
