"""Moving feeds from offsets to keys, and superseded full copies out of the lake."""

import datetime as dt

from lakeload.operators.load import run_load
from lakeload.operators.upkeep import convert_offsets_to_keys
from lakeload.sources.tables import SourceCatalog

from test_load import RUN, context, feed_row, lines, rows

HOUR = dt.timedelta(hours=1)


def test_converted_feeds_load_by_key(spark, workdir):
    source = rows(spark, 10).union(rows(spark, 6, start=6)).union(rows(spark, 6, start=6))  # key 6 three times
    feeds = [feed_row("F.A ", "T", sp=5), feed_row("F.B", "T", sp=7), feed_row("F.C", "T", sp=12), feed_row("F.D", "T"),
             feed_row("F.E", "T", sp=13), feed_row("F.F", "T", sp=3, high=3), feed_row("F.G", "U"), feed_row("F.H", "T", key="")]
    ctx = context(spark, workdir, feeds, {"T": source, "U": source.limit(0)})
    assert sorted(convert_offsets_to_keys(ctx)) == [
        ("F.A", 5, 12, "converted", 5, 0), ("F.B", 7, 12, "converted", 5, 2), ("F.C", 12, 12, "converted", 10, 0),
        ("F.D", 0, 12, "converted", None, 0), ("F.E", 13, 12, "shrunk", None, None), ("F.G", 0, 0, "converted", None, 0)]
    assert ctx.state.get("F.E")["version"] == 1 and ctx.state.get("F.B")["starting_point"] == 7
    ctx.catalog = SourceCatalog({"T": source.where("id > 3").union(rows(spark, 11, start=11)), "U": source})  # three rows deleted
    keys = lambda feed, ts: [int(x.split(",")[0]) for x in lines(spark, ctx, run_load(ctx, feed, ts).filename)]
    assert sorted(keys("F.B", RUN)) == [6, 6, 6, 7, 8, 9, 10, 11]
    assert keys("F.C", RUN + HOUR) == [11]  # an offset of 12 would be beyond the 10 rows left
    assert len(keys("F.D", RUN + 2 * HOUR)) == 10 and keys("F.D", RUN + 3 * HOUR) == []
    assert sorted(x[0] for x in convert_offsets_to_keys(ctx)) == ["F.E", "F.G"]  # those still without a key
