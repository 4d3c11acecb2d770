"""Loads read only what they need: table names and key bounds reach the scan, and a saved key replaces the search."""

import datetime as dt
import re

from pyspark.sql import functions as F

from lakeload.operators import load
from lakeload.operators.load import run_load
from lakeload.plans.quality import null_profile
from lakeload.sources.tables import SourceCatalog

from test_load import RUN, context, feed_row


def pushed(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(re.findall(r"PushedFilters: \[.*?\](?=, ReadSchema|\n|$)", plan))


def shared_source(spark, workdir, n):
    path = f"{workdir}/shared-{n}"
    spark.range(1, n + 1).select("id", F.element_at(F.array(F.lit("If_A"), F.lit("IF_A"), F.lit("IF_B")), (F.col("id") % 3 + 1).cast("int")).alias("source_table"),
                                 F.lit("x").alias("note")).write.parquet(path)
    return SourceCatalog({}, spark.read.parquet(path))


def test_increment_filters_reach_the_scan(spark, workdir, monkeypatch):
    ctx = context(spark, workdir, [feed_row("F.A", "IF_A"), feed_row("F.B", "if_b")], {})
    ctx.catalog = shared_source(spark, workdir, 30)
    assert "source_table" in pushed(ctx.catalog.rows("if_a")) and ctx.catalog.rows("if_a").count() == 20 and ctx.catalog.rows("none").count() == 0
    assert run_load(ctx, "F.A", RUN).row_count == 20
    ctx.catalog = shared_source(spark, workdir, 60)
    seen = []
    real = load._lines_for_source
    monkeypatch.setattr(load, "_lines_for_source", lambda *a: seen.append(real(*a)) or seen[-1])
    monkeypatch.setattr(load, "grouped_rank_search", None)  # the saved key makes it unnecessary
    second = run_load(ctx, "F.A", RUN + dt.timedelta(hours=1))
    assert second.row_count == 20 == second.rows.count() and second.new_starting_point == 40
    assert sorted(int(r.value.split(",")[0]) for r in spark.read.text(ctx.lake.physical(second.filename)).collect()) == [i for i in range(31, 61) if i % 3 != 2]
    assert "GreaterThanOrEqual(id,30)" in pushed(seen[0]) and "source_table" in pushed(seen[0])


def test_search_goes_on_where_the_saved_key_does_not_fit(spark, workdir):
    ctx = context(spark, workdir, [feed_row("F.A", "IF_A", sp=5, high=30)], {})  # its offset is behind its key
    ctx.catalog = shared_source(spark, workdir, 30)
    run = run_load(ctx, "F.A", RUN)
    assert run.row_count == 15 == run.rows.count()


def test_null_profile_groups_each_column_on_its_own(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (2, "a")], "k int, v string")
    found = null_profile(rows, "t")
    assert "Expand" not in found._jdf.queryExecution().toString()  # no copy of every row for each column
    assert sorted(found.collect()) == [("t", "k", 3, 0, 2), ("t", "v", 3, 1, 1)]
    assert sorted(null_profile(rows.limit(0), "t").collect()) == [("t", "k", 0, 0, 0), ("t", "v", 0, 0, 0)]
