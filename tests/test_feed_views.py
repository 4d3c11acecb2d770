"""Feed reports, state advance and audit over feed views derived from the customer and orders tables.

The views are made up for the test: one feed per customer, its orders as the
feed's source rows.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeload.operators.audit import AuditLog, audit_rows
from lakeload.operators.state import advance_state
from lakeload.plans.feeds import feed_backlog, lagging_feeds

VIEWS = """
CREATE OR REPLACE TEMPORARY VIEW feed_state AS
SELECT 'feed_' || CAST(c_custkey AS STRING) AS feed,
       lower(c_mktsegment) || '/' AS output_folder,
       CASE WHEN c_custkey % 3 = 0 THEN 'update' ELSE 'append' END AS table_type,
       CAST(c_nationkey % 5 AS BIGINT) AS counter,
       c_custkey % 8 AS starting_point,
       c_custkey % 7 = 0 AS running
FROM customer;
CREATE OR REPLACE TEMPORARY VIEW feed_rows AS
SELECT 'feed_' || CAST(o_custkey AS STRING) AS feed, o_orderkey AS pk FROM orders;
CREATE OR REPLACE TEMPORARY VIEW feed_runs AS
SELECT s.feed, s.counter,
       CASE WHEN s.table_type = 'update' THEN count(r.pk)
            ELSE greatest(count(r.pk) - s.starting_point, 0) END AS row_count
FROM feed_state s LEFT JOIN feed_rows r ON r.feed = s.feed
WHERE s.running
GROUP BY s.feed, s.counter, s.table_type, s.starting_point
"""


@pytest.fixture(scope="module")
def views(spark, sf01):
    for t in ("customer", "orders"):
        spark.read.parquet(os.path.join(sf01, f"{t}.parquet")).createOrReplaceTempView(t)
    for stmt in VIEWS.split(";"):
        spark.sql(stmt)
    return spark.table("feed_state"), spark.table("feed_rows"), spark.table("feed_runs")


def test_backlog(views):
    state, rows, _ = views
    b = feed_backlog(state.withColumn("table_name", F.col("feed")),
                     rows.withColumnRenamed("feed", "source_table")).agg(
        F.count(F.lit(1)), F.sum("pending"), F.count_if("shrunk")).first()
    assert tuple(b) == (1000, 6597, 29)


def test_lagging(views):
    state, _, _ = views
    lag = lagging_feeds(state).collect()
    assert len(lag) == 312 and len({r.output_folder for r in lag}) == 5
    assert {r.counter for r in lag} == {2} and sum(1 for r in lag if r.running) == 51


def test_advance_twice_is_advance_once(views):
    state, _, runs = views
    r = runs.withColumn("run_date", F.lit(dt.date(2024, 1, 16)))
    st = state.withColumn("from_date", F.lit(None).cast("date")).withColumn("high_key", F.lit(None).cast("bigint"))
    once = advance_state(st, r)
    twice = advance_state(once, r)
    sums = twice.agg(F.count(F.lit(1)), F.sum("counter"), F.sum("starting_point")).first()
    assert tuple(sums) == (1500, 3236, 6197)
    assert tuple(st.agg(F.sum("counter"), F.sum("starting_point")).first()) == (3021, 5242)


def test_audit_appended_twice_keeps_one_row_per_file(spark, views, workdir):
    state, _, runs = views
    start = dt.datetime(2024, 1, 16, 0, 0)
    r = runs.join(state.select("feed", "table_type"), "feed").select(
        "feed", "counter", "row_count",
        F.concat(F.lit("lake://zone/"), F.lit("2024.01.16/00/"), F.col("feed"), F.lit("-"),
                 F.col("counter").cast("string")).alias("filename"),
        F.lit(start).cast("timestamp_ntz").alias("start_ts"), F.lit(start).cast("timestamp_ntz").alias("end_ts"),
        ((F.col("counter") > 1) & (F.col("table_type") != "update")).alias("incremental"),
        F.lit(None).cast("array<struct<name:string,value:string>>").alias("metadata"))
    log = AuditLog(spark, f"{workdir}/audit")
    log.append(audit_rows(r))
    log.append(audit_rows(r))
    got = log.read()
    assert got.count() == 215
    # incremental: the run resumed from a saved position (counter above 1, not an update feed)
    expected = runs.join(state.select("feed", "table_type"), "feed").where(
        (F.col("counter") > 1) & (F.col("table_type") != "update")).count()
    assert got.where(F.col("is_incremental") == "Yes").count() == expected
