"""Streams over files that arrive in steps, restarted from their checkpoints."""

import datetime as dt

from pyspark.sql import functions as F

from lakeload.operators.load import LoadContext
from lakeload.sources.tables import SourceCatalog
from lakeload.streaming.ingest import stream_load, stream_runs
from lakeload.streaming.landing import hourly_counts, stream_dedup, stream_hourly_counts

from test_load import SETTINGS, feed_row

SCHEMA = "id bigint, note string, ts timestamp_ntz"


def _drop(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _stream(spark, folder):
    return (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def test_stream_load_numbers_batches_and_resumes(spark, workdir):
    src = f"{workdir}/in"
    settings = spark.createDataFrame([feed_row("F.S", "S", counter=4)], SETTINGS)
    ctx = LoadContext.create(spark, settings, SourceCatalog({}), f"{workdir}/lake", lake_prefix="lake://")
    t0 = dt.datetime(2024, 1, 1)
    _drop(spark, src, "a", [(i, "x", t0) for i in range(6)])
    stream_load(ctx, _stream(spark, src), "F.S", f"{workdir}/cp").awaitTermination()
    _drop(spark, src, "b", [(i, "y", t0) for i in range(6, 10)])
    stream_load(ctx, _stream(spark, src), "F.S", f"{workdir}/cp").awaitTermination()
    stream_load(ctx, _stream(spark, src), "F.S", f"{workdir}/cp").awaitTermination()  # idle
    runs = sorted(tuple(r) for r in stream_runs(ctx, "F.S").collect())
    assert runs == [(4, 6), (5, 4)]
    st = ctx.state.get("F.S")
    assert (st["counter"], st["starting_point"]) == (6, 10)
    assert ctx.audit.read().count() == 2


def test_dedup_across_restarts(spark, workdir):
    src, out = f"{workdir}/in", f"{workdir}/landed"
    t0 = dt.datetime(2024, 1, 1, 5)
    _drop(spark, src, "a", [(1, "x", t0), (1, "x", t0), (2, None, t0)])
    stream_dedup(_stream(spark, src), out, f"{workdir}/cp", time_col="ts").awaitTermination()
    _drop(spark, src, "b", [(1, "x", t0), (2, None, t0), (1, "resent", t0 + dt.timedelta(hours=1))])
    stream_dedup(_stream(spark, src), out, f"{workdir}/cp", time_col="ts").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).drop("_day").collect())
    assert got == sorted([(1, "x", t0), (2, None, t0), (1, "resent", t0 + dt.timedelta(hours=1))])


def test_hourly_counts_drop_rows_later_than_the_bound(spark, workdir):
    src, out = f"{workdir}/in", f"{workdir}/out"
    schema = "unit_code string, sent_at timestamp_ntz"
    t = dt.datetime(2024, 1, 1, 12)
    batches = [
        [(" a", t), ("A", t + dt.timedelta(hours=1))],
        [("a", t + dt.timedelta(hours=10)), ("b", t + dt.timedelta(hours=1)), ("b", t - dt.timedelta(hours=9))],
        [("b", t + dt.timedelta(hours=4)), ("b", t + dt.timedelta(hours=3, minutes=59)), (None, None)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/{i}")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(src))
    stream_hourly_counts(stream, out, f"{workdir}/cp").awaitTermination()
    got = {(r.unit, r.hour_start): r.n_rows for r in hourly_counts(spark, out).collect()}
    # brute force: each batch judged against the greatest time of the earlier batches
    expected, mx = {}, None
    for rows in batches:
        for unit, ts in rows:
            if ts is None or (mx is not None and ts < mx - dt.timedelta(hours=6)):
                continue
            k = (unit.strip().upper(), ts.replace(minute=0, second=0, microsecond=0))
            expected[k] = expected.get(k, 0) + 1
        mx = max([m for m in [mx] + [ts for _, ts in rows if ts] if m is not None])
    assert got == expected
