"""Cases in which a load could lose rows: folders of part files, long keys, backfills, shrunk sources."""

import datetime as dt

from pyspark.sql import functions as F

from lakeload.jobs import table_stream
from lakeload.operators.extract import _literal
from lakeload.plans.feed_files import snapshot_history
from lakeload.plans.lake import compact_feed_history
from lakeload.plans.secrets import secret_scan


def test_stream_reads_a_table_stored_as_a_folder(spark, workdir):
    spark.range(10).repartition(3).write.parquet(f"{workdir}/notes.parquet")
    stream = table_stream(spark, workdir, "notes")
    query = stream.writeStream.format("memory").queryName("folder_rows").option(
        "checkpointLocation", f"{workdir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_rows").count() == 10


def test_zoneless_literals_keep_their_time(spark):
    from pyspark.sql import types as T

    noon = dt.datetime(2024, 1, 1, 12)
    row = spark.range(1).select(_literal(noon, T.TimestampNTZType()).cast("string").alias("t")).first()
    assert row.t == "2024-01-01 12:00:00"


def test_short_passwords_are_found(spark):
    # made-up settings and lines
    settings = spark.createDataFrame([("P.S.T", "abc", None)], "feed string, db_password string, metadata array<struct<name:string,value:string>>")
    lines = spark.createDataFrame([("f", "1, abc, x")], "file_path string, value string")
    audit = spark.createDataFrame([], "filename string")
    kinds = {r.kind for r in secret_scan(settings, lines, audit).where(F.col("source") == "lake_lines").collect()}
    assert kinds == {"known_password"}


def test_compaction_keeps_every_line(spark, workdir):
    lines = spark.range(500).select(F.lit("s3://lake/CAST/2024.01.02/03/T1-1").alias("file_path"), F.col("id").cast("string").alias("value"))
    assert compact_feed_history(lines, "T1", f"{workdir}/compact").count() == 500


def test_snapshot_versions_span_gaps_in_run_numbers(spark):
    path = "lake://zone/M/2024.01.0{0}/05/GM-{0}"
    runs = {1: ["1, a", "2, b"], 3: ["1, a", "note"], 4: ["1, c", "2, b"], 9: ["1, c", "1, d"]}
    lines = spark.createDataFrame([(path.format(n), v) for n, own in runs.items() for v in own], "file_path string, value string")
    settings = spark.createDataFrame([("P.S.GM ", "update", "lake://zone/", "M/", "GM")],
                                     "feed string, table_type string, root string, output_folder string, table_name string")
    versions, keyless = snapshot_history(lines, settings)
    assert sorted(tuple(r)[1:] for r in versions.collect()) == [
        (1, 1, 4, "1, a"), (1, 4, 9, "1, c"), (1, 9, None, "1, d"), (2, 1, 3, "2, b"), (2, 4, 9, "2, b")]
    assert [r.value for r in keyless.collect()] == ["note"]
