"""Feed loads: modes, successive increments, retries after a stop, and idempotent replays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeload.feed import FeedRejected
from lakeload.operators.load import LoadContext, resume_load, run_all_feeds, run_load
from lakeload.sources.tables import SourceCatalog

RUN = dt.datetime(2024, 1, 15, 18, 30)  # midnight of 16 January in IST

SETTINGS = ("feed string, root string, output_folder string, db_password string, table_schema string, "
            "table_name string, table_type string, key_column string, url string, from_date string, "
            "ts_column string, counter bigint, starting_point bigint, high_key bigint, running boolean, "
            "metadata array<struct<name:string,value:string>>")


def feed_row(name, table, table_type="append", key="ID", url=None, from_date=None, ts=None, counter=1,
             sp=0, high=None, folder="sales/", meta=None):
    # made-up settings; the password is a placeholder
    return (name, "lake://zone/", folder, "placeholder", "APP", table, table_type, key, url, from_date, ts,
            counter, sp, high, None, meta)


def context(spark, workdir, feeds, tables):
    settings = spark.createDataFrame(feeds, SETTINGS)
    return LoadContext.create(spark, settings, SourceCatalog(tables), workdir, lake_prefix="lake://")


def rows(spark, n, start=1):
    return spark.createDataFrame([(i, f"r{i}", dt.datetime(2024, 1, 1) + dt.timedelta(days=i % 20))
                                  for i in range(start, n + 1)], "id bigint, note string, ts timestamp_ntz")


def lines(spark, ctx, filename):
    return sorted(r.value for r in spark.read.text(ctx.lake.physical(filename)).collect())


def test_successive_offset_loads(spark, workdir):
    tables = {"ORDERS": rows(spark, 10)}
    ctx = context(spark, workdir, [feed_row("F.ORDERS", "ORDERS")], tables)
    r1 = run_load(ctx, "F.ORDERS", RUN)
    assert (r1.counter, r1.row_count, r1.new_starting_point) == (1, 10, 10)
    assert r1.filename == "lake://zone/sales/2024.01.16/00/ORDERS-1"
    ctx.catalog.tables["ORDERS"] = rows(spark, 15)
    ctx.catalog._sources["ORDERS"] = (ctx.catalog.tables["ORDERS"], None)
    r2 = run_load(ctx, "F.ORDERS", RUN + dt.timedelta(hours=1))
    assert (r2.counter, r2.row_count, r2.new_starting_point) == (2, 5, 15)
    assert [int(x.split(",")[0]) for x in lines(spark, ctx, r2.filename)] == [11, 12, 13, 14, 15]
    r3 = run_load(ctx, "F.ORDERS", RUN + dt.timedelta(hours=2))
    assert (r3.counter, r3.row_count, r3.new_starting_point) == (3, 0, 15)
    assert lines(spark, ctx, r3.filename) == []
    assert ctx.audit.read().count() == 3
    header = spark.read.text(ctx.lake.physical("lake://zone/schemas/sales/ORDERS")).collect()
    assert [h.value for h in header] == ["id, note, ts"]


def test_replay_with_same_launch_time_changes_nothing(spark, workdir):
    ctx = context(spark, workdir, [feed_row("F.T", "T")], {"T": rows(spark, 4)})
    a = run_load(ctx, "F.T", RUN)
    b = run_load(ctx, "F.T", RUN)
    assert a.as_tuple() == b.as_tuple()
    assert ctx.audit.read().count() == 1
    assert ctx.state.get("F.T")["counter"] == 2


@pytest.mark.parametrize("stop", ["intent", "data", "sidecar", "audit"])
def test_resume_after_a_stop(spark, workdir, stop):
    ctx = context(spark, workdir, [feed_row("F.T", "T", sp=2)], {"T": rows(spark, 6)})

    class Stop(RuntimeError):
        pass

    def fail(step):
        if step == stop:
            raise Stop(step)

    with pytest.raises(Stop):
        run_load(ctx, "F.T", RUN, on_step=fail)
    r = resume_load(ctx, "F.T", RUN + dt.timedelta(hours=3))
    assert (r.counter, r.row_count, r.new_counter, r.new_starting_point) == (1, 4, 2, 6)
    assert r.filename.endswith("2024.01.16/00/T-1")
    audit = ctx.audit.read().collect()
    assert [a.filename for a in audit] == [r.filename]
    st = ctx.state.get("F.T")
    assert (st["counter"], st["starting_point"]) == (2, 6)
    assert len(lines(spark, ctx, r.filename)) == 4


def test_snapshot_keyless_and_date_feeds(spark, workdir):
    feeds = [feed_row("F.SNAP", "S", table_type="update", sp=99),
             feed_row("F.ALL", "A", key=""),
             feed_row("F.DAY", "D", url=" https://x.invalid ", from_date="01/10/2024", ts="TS", sp=5)]
    tables = {"S": rows(spark, 7), "A": rows(spark, 3), "D": rows(spark, 40)}
    ctx = context(spark, workdir, feeds, tables)
    out = {r.feed: r for r in [run_load(ctx, f, RUN) for f in ("F.SNAP", "F.ALL", "F.DAY")]}
    assert (out["F.SNAP"].row_count, out["F.SNAP"].new_starting_point) == (7, 99)
    assert (out["F.ALL"].row_count, out["F.ALL"].new_starting_point) == (3, 3)
    # ts = 1 Jan + (i % 20) days at 00:00 UTC (05:30 IST); the run day is 16 Jan IST,
    # so the window takes 10 to 16 January
    expect = sum(1 for i in range(1, 41) if 10 <= 1 + (i % 20) <= 16)
    assert out["F.DAY"].row_count == expect
    assert ctx.state.get("F.DAY")["from_date"] == dt.date(2024, 1, 16)


def test_rejections(spark, workdir):
    feeds = [feed_row("F.BAD", "T", table_type="snapshot"), feed_row("F.NOKEY", "T", key=None),
             feed_row("F.SHRUNK", "T", sp=100), feed_row("F.OK", "T")]
    ctx = context(spark, workdir, feeds, {"T": rows(spark, 5)})
    with pytest.raises(FeedRejected):
        run_load(ctx, "F.BAD", RUN)
    res = {r[0]: r for r in run_all_feeds(ctx, RUN)}
    assert res["F.BAD"][1] == res["F.NOKEY"][1] == res["F.SHRUNK"][1] == "rejected"
    assert res["F.OK"][1:5] == ("loaded", 1, "lake://zone/sales/2024.01.16/00/T-1", 5)
    again = {r[0]: r for r in run_all_feeds(ctx, RUN)}
    assert again == res
    assert ctx.audit.read().count() == 1


def test_two_feeds_on_one_table_load_independently(spark, workdir):
    feeds = [feed_row("F.A", "T", sp=1, folder="a/"), feed_row("F.B", "T", sp=3, folder="b/")]
    ctx = context(spark, workdir, feeds, {"T": rows(spark, 6)})
    res = {r[0]: r for r in run_all_feeds(ctx, RUN)}
    assert res["F.A"][4] == 5 and res["F.B"][4] == 3
    assert [int(x.split(",")[0]) for x in lines(spark, ctx, res["F.B"][3])] == [4, 5, 6]


def test_keyset_mode_saves_the_high_key(spark, workdir):
    ctx = context(spark, workdir, [feed_row("F.K", "T", high=3)], {"T": rows(spark, 9)})
    r = run_load(ctx, "F.K", RUN, mode="key")
    assert r.row_count == 6 and ctx.state.get("F.K")["high_key"] == 9


def test_metadata_overrides_audit_fields(spark, workdir):
    meta = [{"name": "SensorName", "value": "s1"}, {"name": "filename", "value": "override.txt"},
            {"name": "Owner", "value": "a"}, {"name": "Owner", "value": "b"}]
    ctx = context(spark, workdir, [feed_row("F.M", "T", counter=3, meta=meta)], {"T": rows(spark, 2)})
    r = run_load(ctx, "F.M", RUN)
    a = ctx.audit.read().collect()[0]
    assert a.filename == r.filename and a.sensor_name == "s1" and a.extra == {"Owner": "b"}
    assert a.is_incremental == "Yes" and a.row_count == 2
    assert a.start_date == dt.datetime(2024, 1, 16, 0, 0)


def test_a_foreign_folder_at_the_run_path_is_never_replaced(spark, workdir):
    ctx = context(spark, workdir, [feed_row("F.T", "T")], {"T": rows(spark, 3)})
    target = ctx.lake.physical("lake://zone/sales/2024.01.16/00/T-1")
    spark.createDataFrame([("keep me",)], "value string").write.text(target)
    with pytest.raises(Exception, match="not an earlier attempt"):
        run_load(ctx, "F.T", RUN)
    assert [r.value for r in spark.read.text(target).collect()] == ["keep me"]


def test_exported_runs_together_equal_the_source(spark, workdir):
    import random
    rnd = random.Random(11)
    ctx = context(spark, workdir, [feed_row("F.P", "P")], {})
    data, next_key, files = [], 1, []
    for step in range(3):
        next_key += 1  # keys of a new append lie above those already loaded
        for _ in range(rnd.randint(3, 12)):  # appends with repeated keys and exact copies
            k = next_key
            next_key += rnd.choice([0, 1, 1, 2])
            data.append((k, f"v{rnd.randint(0, 2)}", dt.datetime(2024, 1, 1)))
        df = spark.createDataFrame(list(data), "id bigint, note string, ts timestamp_ntz")
        ctx.catalog.tables["P"] = df
        ctx.catalog._sources["P"] = (df, None)
        r = run_load(ctx, "F.P", RUN + dt.timedelta(hours=step))
        files.append(ctx.lake.physical(r.filename))
        assert r.new_starting_point == len(data)
    exported = sorted(r.value for r in spark.read.text(files).collect())
    assert exported == sorted(f"{k}, {n}, 2024-01-01 00:00:00" for k, n, _ in data)


def test_single_file_runs(spark, workdir):
    import os
    feeds = [feed_row("F.A", "T", folder="a/"), feed_row("F.B", "T", folder="b/")]
    ctx = context(spark, workdir, feeds, {"T": rows(spark, 50).repartition(4)})
    ctx.single_file = True
    for r in run_all_feeds(ctx, RUN):
        folder = ctx.lake.physical(r[3])
        assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1
        assert spark.read.text(folder).count() == 50


def test_a_failing_feed_does_not_stop_the_others(spark, workdir):
    feeds = [feed_row("F.GOOD", "T"), feed_row("F.NOKEY", "T", key="MISSING", folder="a/"), feed_row("F.TAKEN", "T", folder="b/"),
             feed_row("F.SNAP", "T", "update", key="MISSING", folder="c/"), feed_row("F.NAME", "T;", folder="d/"),
             feed_row("F.COUNT", "T", folder="e/", sp=-1)]
    ctx = context(spark, workdir, feeds, {"T": rows(spark, 4)})
    taken = ctx.lake.physical("lake://zone/b/2024.01.16/00/T-1")
    spark.range(3).write.parquet(taken)
    got = {r[0]: (r[1], r[4]) for r in run_all_feeds(ctx, RUN)}
    assert got == {"F.GOOD": ("loaded", 4), "F.NOKEY": ("failed", None), "F.TAKEN": ("failed", None), "F.SNAP": ("loaded", 4),
                   "F.NAME": ("rejected", None), "F.COUNT": ("rejected", None)}
    assert spark.read.parquet(taken).count() == 3
    assert {f: ctx.state.get(f)["counter"] for f in ("F.GOOD", "F.NOKEY", "F.TAKEN", "F.SNAP")} == {
        "F.GOOD": 2, "F.NOKEY": 1, "F.TAKEN": 1, "F.SNAP": 2}
    with pytest.raises(KeyError):
        run_load(ctx, "F.NOKEY", RUN)
