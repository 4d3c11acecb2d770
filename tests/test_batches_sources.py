"""Catch-up and backfill runs, JDBC scans, the secret scan and export plans."""

import datetime as dt
import os
import pathlib

import pytest
from pyspark.sql import functions as F
from lakeload.operators.export import export_run
from lakeload.plans.secrets import secret_scan


def _keyed(spark, keys):
    return spark.createDataFrame([(k, f"r{i}", dt.datetime(2024, 1, 1)) for i, k in enumerate(keys)],
                                 "id bigint, note string, ts timestamp_ntz")


def test_secret_scan_finds_without_showing(spark):
    # made-up credentials for the test
    settings = spark.createDataFrame(
        [("F.A", "hunter2secret", [{"name": "Note", "value": "password=abc123"}]), ("F.B", None, None)],
        "feed string, db_password string, metadata array<struct<name:string,value:string>>")
    lines = spark.createDataFrame([("lake://z/a/2024.01.01/00/T-1", "1, hunter2secret, x"),
                                   ("lake://z/a/2024.01.01/00/T-1", "2, clean, y")], "file_path string, value string")
    audit = spark.createDataFrame([("f", "", "", None)],
                                  "filename string, sensor_name string, sensor_id string, "
                                  "extra array<struct<name:string,value:string>>")
    found = {(r.source, r.kind): r.n_hits for r in secret_scan(settings, lines, audit).collect()}
    assert found == {("feed_settings", "stored_password"): 1, ("feed_settings.metadata", "password_pattern"): 1,
                     ("lake_lines", "known_password"): 1}
    text = " ".join(map(str, secret_scan(settings, lines, audit).collect()))
    assert "hunter2secret" not in text and "abc123" not in text


def test_secret_scan_searches_every_field_for_any_password(spark):
    # made-up credentials for the test
    settings = spark.createDataFrame(
        [("F.A", "p;w=1", "jdbc:x://u:p;w=1@h/db", "ann"), ("F.B", "p;w", "jdbc:x://h/db", "p;w"), ("F.C", "", None, None)],
        "feed string, db_password string, db_url string, db_user string")
    lines = spark.createDataFrame([("T-1", "1, (p;w=1), x"), ("T-1", "2, p;w=12, xp;w"), ("T-2", None), ("T-2", "xp;w")], "file_path string, value string")
    audit = spark.createDataFrame([("f", "by p;w", 3)], "filename string, note string, row_count int")
    found = {(r.location, r.field, r.kind): r.n_hits for r in secret_scan(settings, lines, audit).where("kind != 'stored_password'").collect()}
    assert found == {("F.A", "db_url", "password_pattern"): 1, ("F.A", "db_url", "known_password"): 1, ("F.B", "db_user", "known_password"): 1,
                     ("T-1", "line", "known_password"): 2, ("f", "note", "known_password"): 1}


def test_export_plan_keeps_rows_spread(spark, sf01, workdir):
    li = spark.read.parquet(os.path.join(sf01, "lineitem.parquet"))
    plan = li.select(F.col("l_orderkey"))._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    spread = li.repartition(4)
    n = export_run(spread, f"{workdir}/li", "text")
    assert n == li.count()
    assert len([f for f in os.listdir(f"{workdir}/li") if f.startswith("part-")]) > 1
