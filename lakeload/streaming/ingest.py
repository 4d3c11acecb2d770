"""Streaming ingestion: each micro-batch of a feed becomes one numbered run."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.feed import FeedRejected
from lakeload.functions.paths import local_time
from lakeload.operators.export import export_run, read_small_text, set_run_aside, write_sidecar
from lakeload.operators.load import LoadContext, _read_feeds, audit_runs


def stream_load(ctx: LoadContext, stream: DataFrame, feed_key: str, checkpoint: str,
                trigger_once: bool = True):
    """Starts a stream exporting every micro-batch of ``stream`` as one run of the feed.

    A batch takes the feed's next counter; without other loads in between,
    counters follow the batch numbers. Batches belong to their stream, which
    Spark names in the checkpoint: a second stream for the same feed, or one
    whose checkpoint was lost, has batches of its own.

    A batch is done when a state saved by it exists. One that was stopped
    earlier is repeated: at its recorded path if the feed's state is still the
    same, else as the feed's next run, with the rows that it had already put in
    the lake set aside. A batch stopped between its audit row and the state
    keeps its file and only adds its rows to the offset. With ``trigger_once``
    the stream processes what is available and stops.
    """
    (feed, reasons), = _read_feeds(ctx, [feed_key])
    if reasons:
        raise FeedRejected(feed.key, reasons)
    spark = ctx.spark

    def batch(df: DataFrame, batch_id: int) -> None:
        name = json.loads(read_small_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]
        tag = f"stream-{name}-{batch_id}"
        mine = F.col("feed") == feed.key
        if not ctx.state.states.read().where(mine & (F.col("saved_by") == tag)).isEmpty():
            return
        tries = ctx.state.intents.read().where(mine & (F.col("mode") == tag)).orderBy(F.desc("version")).take(1)
        st = ctx.state.get(feed.key)
        it = tries[0].asDict() if tries else None
        rows = None
        if it and it["version"] != st["version"]:  # another load has moved the feed on
            path, run_id = ctx.lake.physical(it["filename"]), _run_id(tag, it)
            if read_small_text(spark, f"{path}/_LAKELOAD_RUN") == run_id:
                audited = ctx.audit.read().where(F.col("filename") == it["filename"]).take(1)
                rows = int(audited[0]["row_count"]) if audited else None
                if rows is None:
                    set_run_aside(spark, path, f"{ctx.work}/stopped/{tag}-{it['version']}", run_id)
            it = None
        if rows is None:
            if it is None:
                run_ts, counter = ctx.clock(), int(st["counter"])
                it = {"feed": feed.key, "counter": counter, "run_ts": run_ts, "mode": tag, "filename": feed.data_path(counter, run_ts),
                      "version": st["version"], "starting_point": st["starting_point"]}
                ctx.state.record_intents([it])
            rows = export_run(df, ctx.lake.physical(it["filename"]), "text", run_id=_run_id(tag, it))
            write_sidecar(spark, df.schema, ctx.lake.physical(feed.sidecar_path))
            audit_runs(ctx, [(feed, it, rows)])
        ctx.state.advance(spark.createDataFrame(
            [(feed.key, int(st["counter"]), rows, local_time(ctx.clock(), ctx.zone).date(), tag)],
            "feed string, counter bigint, row_count bigint, run_date date, saved_by string"))

    w = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_once else w
    return w.start()


def _run_id(tag: str, intent: dict) -> str:
    return f"{tag}|{intent['filename']}"


def stream_runs(ctx: LoadContext, feed_key: str) -> DataFrame:
    """The feed's streamed runs: one (counter, row_count) per micro-batch that has reached the lake."""
    runs = ctx.state.intents.read().where((F.col("feed") == feed_key.strip()) & F.col("mode").startswith("stream-"))
    audit = ctx.audit.read().select("filename", "counter", "row_count")
    latest = runs.groupBy("mode").agg(F.max_by("filename", "version").alias("filename"))
    return latest.join(audit, "filename").select("counter", "row_count")
