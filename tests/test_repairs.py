"""Missing rows, roll-backs, compaction, launcher rounds and audit tables, each with a second call or a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeload.operators import rounds
from lakeload.operators.audit_tables import AuditTables, RoutedAuditLog
from lakeload.operators.load import run_load
from lakeload.operators.rounds import run_launch_round
from lakeload.operators.tables import BatchTable
from lakeload.sources.tables import SourceCatalog

from test_load import RUN, context, feed_row, lines, rows

HOUR = dt.timedelta(hours=1)


class Stop(RuntimeError):
    pass


def keys(spark, ctx, filename):
    return sorted(int(x.split(",")[0]) for x in lines(spark, ctx, filename))


def test_compaction_loses_and_doubles_nothing(spark, workdir, monkeypatch):
    table = BatchTable(spark, f"{workdir}/t", spark.range(0).schema)
    held = lambda: sorted(r.id for r in table.read().collect())
    table.compact()
    for i in range(3):
        table.append(spark.range(i, i + 1))
    real = BatchTable._write

    def write_and_append(self, df, name):  # a run appends while the new files are written
        real(self, df, name)
        if name.startswith("packed"):
            monkeypatch.setattr(BatchTable, "_write", real)
            self.append(spark.range(7, 8))

    monkeypatch.setattr(BatchTable, "_write", write_and_append)
    table.compact()
    assert held() == [0, 1, 2, 7]
    monkeypatch.setattr("lakeload.operators.tables.create_new_text", lambda *_: False)
    with pytest.raises(RuntimeError):  # another compaction was faster
        table.compact()
    monkeypatch.undo()
    assert held() == [0, 1, 2, 7]
    table.compact()
    table.compact(lambda df: df.where("id <> 2"))
    assert held() == [0, 1, 7] and len(table._parts()[0]) == 1


def test_loads_go_on_after_compaction(spark, workdir):
    source = rows(spark, 9)
    ctx = context(spark, workdir, [feed_row("F.T", "T"), feed_row("F.U", "U")], {"T": source.where("id <= 5"), "U": source})
    first = run_load(ctx, "F.T", RUN)
    ctx.catalog = SourceCatalog({"T": source, "U": source})
    second = run_load(ctx, "F.T", RUN + HOUR)
    for _ in range(2):
        ctx.state.compact()
        ctx.audit.table.compact()
        assert ctx.state.states.read().count() == 2 and ctx.state.intents.read().count() == 2
    assert [run_load(ctx, "F.T", t).as_tuple() for t in (RUN, RUN + HOUR)] == [first.as_tuple(), second.as_tuple()]
    assert run_load(ctx, "F.T", RUN + 2 * HOUR).row_count == 0


def test_rounds_share_no_feed_and_clear_their_marks(spark, workdir, monkeypatch):
    feeds = [feed_row("F.A", "A", counter=2), feed_row("F.B", "B", counter=2, table_type="other"), feed_row("F.C", "C", counter=3), feed_row("F.D", "D")]
    ctx = context(spark, workdir, feeds, {t: rows(spark, 4) for t in "ABCD"})
    real, seen = rounds.run_feeds, []

    def load(ctx, names, run_ts):  # another launcher begins its round meanwhile
        seen.append({r.feed for r in ctx.state.current().where("running").collect()})
        assert not rounds._claim(ctx, "F.A", 1, "other") and run_launch_round(ctx, run_ts) == []
        return real(ctx, names, run_ts)

    monkeypatch.setattr(rounds, "run_feeds", load)
    assert sorted(run_launch_round(ctx, RUN)) == [("sales/", "F.A", 2, "loaded", 4, 3), ("sales/", "F.B", 2, "rejected", None, None)]
    assert seen == [{"F.A", "F.B"}]

    def fail(*_):
        raise Stop

    monkeypatch.setattr(rounds, "run_feeds", fail)
    with pytest.raises(Stop):
        run_launch_round(ctx, RUN + HOUR)
    states = {r.feed: (r.counter, r.running) for r in ctx.state.current().collect()}
    assert states == {"F.A": (3, False), "F.B": (2, False), "F.C": (3, False), "F.D": (1, False)}


AUDIT = "filename string, load_date_time string, end_date string, note string"


def test_audit_rows_reach_their_feeds_tables(spark, workdir):
    settings = spark.createDataFrame([("A ", "ds", "Log"), ("B", "ds", "log"), ("C", "d/s", "x=y")], "feed string, audit_dataset string, audit_table string")
    intents = spark.createDataFrame([("A", "a-1"), ("A", "a-1"), ("B ", "b-1"), ("C", "c-1"), ("Z", "z-1")], "feed string, filename string")
    audit = spark.createDataFrame([("a-1", "1", None, "old"), ("a-1", "1", "2", "new"), ("a-1", "0", "2", "older"), ("b-1", "1", "2", None),
                                   ("c-1", "1", None, None), ("z-1", "1", None, None), ("override.txt", "1", None, None)], AUDIT)
    tables = AuditTables(spark, workdir, audit.schema)
    for _ in range(2):
        tables.deliver(audit, intents, settings)
        assert tables.names() == [("d/s", "x=y"), ("ds", "Log"), ("ds", "log")]
        assert sorted((r.audit_table, r.feed, r.note or "") for r in tables.read().collect()) == [("Log", "A", "new"), ("log", "B", ""), ("x=y", "C", "")]
        assert tables.table("ds", "Log").read().count() == 1 and tables.unassigned.read().count() == 2


def test_loads_fill_their_feeds_audit_tables(spark, workdir):
    ctx = context(spark, workdir, [feed_row("F.T", "T")], {"T": rows(spark, 4)})
    ctx.audit = RoutedAuditLog(spark, f"{workdir}/audit", ctx.settings.withColumns({"audit_dataset": F.lit("ds"), "audit_table": F.lit("log")}))
    for t in (RUN, RUN, RUN + HOUR):
        run_load(ctx, "F.T", t)
    assert sorted(r.counter for r in ctx.audit.tables.table("ds", "log").read().collect()) == [1, 2]
