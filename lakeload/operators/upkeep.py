"""Keeping many feeds in order: moving them to loads by key, and full copies out of the lake."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.times import ntz_literal
from lakeload.operators.export import path_exists, set_run_aside
from lakeload.operators.extract import grouped_rank_search
from lakeload.operators.load import LoadContext, _parallel, _read_feeds
from lakeload.operators.repairs import _count_lines, _source_rows
from lakeload.operators.state import VERSION_SCHEMA
from lakeload.operators.tables import BatchTable


def convert_offsets_to_keys(ctx: LoadContext) -> list[tuple]:
    """Lets the feeds that load by row offset, and have no saved key yet, load by key from now on.

    A row deleted in the source lowers the rank of all later rows, so an offset
    then passes over new ones; a key doesn't. The saved key becomes the highest
    one that lies wholly within the offset, so nothing is passed over; rows that
    share the next key are exported again. All feeds are searched together, over
    their keys alone. Feeds whose source holds fewer rows than their offset keep
    their state. A feed without a key below its offset loads by offset once more,
    which saves one.

    Returns (feed, starting_point, source_rows, status, high_key, repeated_rows)
    per feed, with status ``converted`` or ``shrunk``.
    """
    spark = ctx.spark
    states = {r["feed"]: r for r in ctx.state.current().where("high_key IS NULL").collect()}
    feeds = [f for f, _ in _read_feeds(ctx, None) if f.mode == "offset" and f.table_type == "append" and f.key in states]
    if not feeds:
        return []
    offset = {r: int(states[f.key]["starting_point"]) for r, f in enumerate(feeds)}
    keys = reduce(DataFrame.unionByName, [rows.select("_r", "_k") for _, rows in _source_rows(ctx, feeds)]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r["_r"]: r for r in keys.groupBy("_r").agg(F.count("*").alias("n"), F.count("_k").alias("keyed"), F.max("_k").alias("top")).collect()}
        total = {r: sizes[r]["n"] if r in sizes else 0 for r in offset}
        # key and rows up to it; an offset past all keyed rows ends at the highest key
        ends = {r: (sizes[r]["top"], sizes[r]["keyed"]) for r, s in offset.items() if r in sizes and sizes[r]["keyed"] <= s <= total[r]}
        inside = {r: s for r, s in offset.items() if 0 < s <= total[r] and r not in ends}
        found = grouped_rank_search(keys, "_r", "_k", inside) if inside else {}
        ends |= {r: (key, below + equal) for r, (key, below, equal) in found.items() if below + equal == offset[r]}
        split = [(r, key, below) for r, (key, below, _) in found.items() if r not in ends and below]
        if split:  # the offset lies among rows that share a key: the key before it counts
            cuts = F.broadcast(spark.createDataFrame(split, "_r int, cut bigint, below bigint"))  # one row per feed
            ends |= {r["_r"]: (r["key"], r["below"]) for r in keys.join(cuts, "_r").where("_k < cut").groupBy("_r", "below").agg(
                F.max("_k").alias("key")).collect()}
    finally:
        keys.unpersist()
    out, saved = [], []
    for r, feed in enumerate(feeds):
        if total[r] < offset[r]:
            out.append((feed.key, offset[r], total[r], "shrunk", None, None))
            continue
        key, covered = ends.get(r, (None, 0))
        out.append((feed.key, offset[r], total[r], "converted", key, offset[r] - covered))
        if key is not None:
            state = {**states[feed.key].asDict(), "high_key": key, "version": states[feed.key]["version"] + 1}
            saved.append(tuple(state[c] for c in VERSION_SCHEMA.fieldNames()))
    ctx.state.load_by_key([x[0] for x in out if x[3] == "converted"])
    if saved:
        ctx.state.save(spark.createDataFrame(saved, VERSION_SCHEMA))
    return out


RETIRED_SCHEMA = "feed string, filename string, archived_as string, n_lines bigint"


def retire_old_snapshots(ctx: LoadContext, keep_from: dt.datetime) -> list[tuple]:
    """Moves full copies of tables that were superseded by ``keep_from`` (UTC) out of the lake.

    Feeds that export their whole table in every run fill the lake with
    repeats. A run's copy is moved once a later complete run of its feed was
    launched at or before ``keep_from``; complete runs have an audit row and a
    file in the lake. So each table can still be read as it was at that time or
    later. The files move to ``retired`` in the work folder, and a table beside
    them says where each one is; audit rows and intents stay. A file that two
    feeds share goes once neither needs it. After a stop, a second call moves
    the rest.

    Returns (feed, filename, n_lines) per retired run.
    """
    spark = ctx.spark
    archive = BatchTable(spark, f"{ctx.work}/retired/files", spark.createDataFrame([], RETIRED_SCHEMA).schema)
    whole = (F.col("table_type") == "update") | ((F.col("table_type") == "append") & (F.col("key_column") == "")
                                                 & (F.trim(F.coalesce("url", F.lit(""))) == ""))
    runs = ctx.state.intents.read().withColumn("feed", F.trim("feed")).join(
        ctx.settings.where(whole).select(F.trim("feed").alias("feed")), "feed", "left_semi").join(
        ctx.audit.read().select("filename"), "filename", "left_semi").join(archive.read(), ["feed", "filename"], "left_anti").groupBy(
        "feed", "filename").agg(F.max(F.struct("run_ts", "version")).alias("at")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        there: list[tuple[str]] = []  # names of whole copies still in the lake, which this job keeps few
        names = [r[0] for r in runs.select("filename").distinct().collect()]
        _parallel(lambda name: path_exists(spark, ctx.lake.physical(name)) and there.append((name,)), names)
        complete = runs.join(spark.createDataFrame(there, "filename string"), "filename")
        following = F.lead("at.run_ts").over(Window.partitionBy("feed").orderBy("at", "filename"))
        old = F.coalesce(following <= ntz_literal(keep_from), F.lit(False))
        unneeded = F.min("old").over(Window.partitionBy("filename"))
        gone = complete.withColumn("old", old).withColumn("unneeded", unneeded).where("unneeded").select("feed", "filename").collect()
    finally:
        runs.unpersist()
    if not gone:
        return []
    aside = {r["filename"]: f"{ctx.work}/retired/{quote(r['filename'], safe='')}" for r in gone}
    lines = _count_lines(ctx, {name: [ctx.lake.physical(name)] for name in aside})
    _parallel(lambda name: set_run_aside(spark, ctx.lake.physical(name), aside[name]), list(aside))
    out = [(r["feed"], r["filename"], lines.get(r["filename"], 0)) for r in gone]
    archive.append(spark.createDataFrame([(feed, name, aside[name], n) for feed, name, n in out], RETIRED_SCHEMA))
    return out
