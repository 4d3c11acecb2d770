"""Feed state: counter, offset, cursors and the running flag, kept as versions.

The state table is append-only; the row with the highest ``version`` per feed
is the current state. A run advances its feed only when the run's counter
equals the saved counter, so replaying a run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.feed import date_cursor
from lakeload.functions.times import CURSOR_FORMAT, cursor_date_column
from lakeload.operators.tables import BatchTable

STATE_COLUMNS = ["feed", "output_folder", "table_type", "counter", "starting_point",
                 "from_date", "high_key", "running", "version"]

STATE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("output_folder", T.StringType()),
    T.StructField("table_type", T.StringType()),
    T.StructField("counter", T.LongType()),
    T.StructField("starting_point", T.LongType()),
    T.StructField("from_date", T.DateType()),
    T.StructField("high_key", T.LongType()),
    T.StructField("running", T.BooleanType()),
    T.StructField("version", T.LongType()),
    T.StructField("date_cursor", T.BooleanType()),
    T.StructField("written_at", T.TimestampNTZType()),  # UTC
    T.StructField("saved_by", T.StringType()),  # the stream batch or launcher that saved this version, if any
])

#: The fields of a new version that a run works out; the store adds the others.
VERSION_SCHEMA = T.StructType(STATE_SCHEMA.fields[:-2])

INTENT_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("counter", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("filename", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("after_key", T.LongType()),
    T.StructField("upto_key", T.LongType()),
    T.StructField("version", T.LongType()),  # of the state that the run starts from
    T.StructField("starting_point", T.LongType()),  # the offset that the run starts from
])


def feed_state_table(settings: DataFrame) -> DataFrame:
    """Typed state from raw settings, without any connection field."""
    return settings.select(
        F.trim("feed").alias("feed"),
        "output_folder",
        "table_type",
        F.col("counter").cast("bigint").alias("counter"),
        F.col("starting_point").cast("bigint").alias("starting_point"),
        cursor_date_column(F.col("from_date")).alias("from_date"),
        F.col("high_key").cast("bigint").alias("high_key"),
        F.coalesce("running", F.lit(False)).alias("running"),
        F.lit(1).cast("bigint").alias("version"),
        date_cursor().alias("date_cursor"),
    )


def check_unique_feeds(state: DataFrame) -> None:
    dup = state.groupBy("feed").count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"feed key {dup[0]['feed']!r} occurs more than once after trimming")


def advance_state(state: DataFrame, runs: DataFrame) -> DataFrame:
    """New state per feed from finished runs.

    ``runs``: feed, counter, row_count, run_date (date) and optionally
    upto_key. A run applies only when its counter equals the saved one:
    counter + 1; offset + row_count (unchanged for update feeds); from_date =
    run date for date-cursor feeds; high_key = upto_key when given; running
    cleared. Feeds without a matching run are unchanged. ``from_date`` keeps
    its type: a date column gets the date, a text column MM/dd/yyyy text.
    """
    r = runs.select(
        "feed", "counter",
        F.col("row_count").alias("_rows"),
        F.col("run_date").alias("_run_date"),
        (F.col("upto_key") if "upto_key" in runs.columns else F.lit(None)).cast("bigint").alias("_upto"),
        (F.col("saved_by") if "saved_by" in runs.columns else F.lit(None)).cast("string").alias("_by"),
        F.lit(True).alias("_applied"),
    ).dropDuplicates(["feed", "counter"])
    j = state.join(r, ["feed", "counter"], "left")
    applied = F.coalesce(F.col("_applied"), F.lit(False))
    if "date_cursor" in state.columns:
        is_date = F.coalesce(F.col("date_cursor"), F.lit(False))
    elif "url" in state.columns:
        is_date = date_cursor()
    else:
        is_date = F.lit(False)
    text_cursor = isinstance(state.schema["from_date"].dataType, T.StringType)
    new_date = F.date_format("_run_date", CURSOR_FORMAT) if text_cursor else F.col("_run_date")
    out = {
        "counter": F.when(applied, F.col("counter") + 1).otherwise(F.col("counter")),
        "starting_point": F.when(applied & (F.col("table_type") != "update"),
                                 F.col("starting_point") + F.col("_rows")).otherwise(F.col("starting_point")),
        "from_date": F.when(applied & is_date, new_date).otherwise(F.col("from_date")),
        "high_key": F.when(applied & (F.col("_rows") > 0) & F.col("_upto").isNotNull(), F.col("_upto")).otherwise(F.col("high_key")),
        "running": F.when(applied, F.lit(False)).otherwise(F.col("running")),
    }
    if "version" in state.columns:
        out["version"] = F.when(applied, F.col("version") + 1).otherwise(F.col("version"))
    if "saved_by" in state.columns:
        out["saved_by"] = F.when(applied, F.col("_by")).otherwise(F.col("saved_by"))
    return j.select(*[out.get(c, F.col(c)).alias(c) for c in state.columns])


def latest_versions(states: DataFrame) -> DataFrame:
    """Each feed's row with the highest version; of several, the one written last. Keys are trimmed."""
    trimmed = states.withColumn("feed", F.trim("feed"))
    newest = F.max_by(F.struct(*states.columns), F.struct("version", F.col("written_at").isNotNull(), "written_at"))
    return trimmed.groupBy("feed").agg(newest.alias("s")).select("s.*")


class StateStore:
    """Versioned feed state plus the recorded intent of each run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.states = BatchTable(spark, f"{path}/state", STATE_SCHEMA)
        self.intents = BatchTable(spark, f"{path}/intents", INTENT_SCHEMA)
        self.by_key = BatchTable(spark, f"{path}/by_key", T.StructType([T.StructField("feed", T.StringType())]))

    def initialise(self, settings: DataFrame) -> None:
        """Writes version 1 of every feed's state, if the store is new."""
        if self.states.exists():
            return
        state = feed_state_table(settings)
        check_unique_feeds(state)
        self.save(state)

    def save(self, versions: DataFrame) -> None:
        """Appends new versions of feeds, stamped with the time."""
        self.states.append(versions.withColumn("written_at", F.to_utc_timestamp(F.now(), F.current_timezone()).cast("timestamp_ntz")))

    def current(self) -> DataFrame:
        return latest_versions(self.states.read())

    def get(self, feed: str):
        rows = latest_versions(self.states.read().where(F.col("feed") == feed)).take(1)
        return rows[0] if rows else None

    def load_by_key(self, feeds: list[str]) -> None:
        """Marks offset feeds to load by their saved key, wherever they have one."""
        new = self.spark.createDataFrame([(f,) for f in feeds], self.by_key.schema).join(self.by_key.read(), "feed", "left_anti")
        if not new.isEmpty():
            self.by_key.append(new)

    def compact(self) -> None:
        """Rewrites states and intents as one file set each, keeping each feed's latest state and every intent.

        The states that streams saved last stay too: a restarted stream looks for its own.
        """
        def keep(states: DataFrame) -> DataFrame:
            streamed = states.where(F.col("saved_by").startswith("stream-"))
            latest = latest_versions(states)
            by_stream = streamed.groupBy("feed", F.regexp_replace("saved_by", "-[0-9]+$", "").alias("of")).agg(
                F.max_by(F.struct(*states.columns), "version").alias("s")).select("s.*")
            return latest.unionByName(by_stream).distinct()

        self.states.compact(keep)
        self.intents.compact()

    def intent(self, feed: str, counter: int):
        rows = (self.intents.read().where((F.col("feed") == feed) & (F.col("counter") == counter))
                .orderBy("run_ts").take(1))
        return rows[0] if rows else None

    def record_intent(self, row: dict) -> None:
        self.record_intents([row])

    def record_intents(self, rows: list[dict]) -> None:
        """Appends the intents of new runs (one batch for all of them)."""
        self.intents.append(self.spark.createDataFrame(
            [tuple(r.get(f) for f in INTENT_SCHEMA.fieldNames()) for r in rows], INTENT_SCHEMA))

    def advance(self, runs: DataFrame) -> None:
        """Appends a new version for every feed that one of ``runs`` advances."""
        cur = self.current()
        new = advance_state(cur, runs)
        changed = new.join(cur.select("feed", F.col("version").alias("_old")), "feed").where(
            F.col("version") != F.col("_old")).drop("_old")
        self.save(changed)
