"""Launcher rounds: the feeds due next are marked as running, loaded and released."""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import quote

from pyspark.sql import functions as F

from lakeload.operators.export import create_new_text, hadoop_path
from lakeload.operators.load import LoadContext, run_feeds
from lakeload.operators.state import VERSION_SCHEMA
from lakeload.plans.feeds import due_feeds

#: After this long, a launcher that claimed a feed and never marked it counts as gone.
PATIENCE = dt.timedelta(minutes=10)


def _claim(ctx: LoadContext, feed: str, version: int, owner: str) -> bool:
    """Whether this launcher is the first to take the feed in this state.

    A claim is a new file named after feed and version; the file system lets
    only one launcher create it.
    """
    for attempt in range(1000):
        path = f"{ctx.work}/state/claims/{quote(feed, safe='')}-{version}-{attempt}"
        if create_new_text(ctx.spark, path, owner):
            return True
        p, fs = hadoop_path(ctx.spark, path)
        made = dt.datetime.fromtimestamp(fs.getFileStatus(p).getModificationTime() / 1000, dt.timezone.utc).replace(tzinfo=None)
        if ctx.clock() - made < PATIENCE:
            return False
    return False


def _mark(ctx: LoadContext, feeds: list[str], running: bool, owner: str, only_own: bool) -> None:
    """Saves the running mark of the feeds as a new version; with ``only_own``, of those that this launcher marked last."""
    now = ctx.state.current().where(F.col("feed").isin(*feeds))
    if only_own:
        now = now.where((F.col("saved_by") == owner) & F.col("running"))
    rows = now.select(*VERSION_SCHEMA.fieldNames()).withColumns({"running": F.lit(running), "version": F.col("version") + 1, "saved_by": F.lit(owner)})
    saved = ctx.spark.createDataFrame(rows.collect(), rows.schema)  # one row per feed
    if not saved.isEmpty():
        ctx.state.save(saved)


def run_launch_round(ctx: LoadContext, run_ts: dt.datetime) -> list[tuple]:
    """Loads the feeds that are due next in every output folder.

    Due are the feeds at a folder's lowest counter above 1, while fewer than ten
    of them run. Each is saved as running before the loads begin, so that other
    launchers count it; of two rounds at once only one gets a feed. The mark
    goes when the load ends, also when it was rejected or failed. Feeds that
    aren't due keep their whole state.

    Returns (output_folder, feed, counter, status, row_count, new_counter).
    """
    owner = f"round-{uuid.uuid4().hex}"
    states = ctx.state.current()
    due = due_feeds(states).join(states.select("feed", "version"), "feed").collect()
    mine = [r for r in due if _claim(ctx, r["feed"], r["version"], owner)]
    if not mine:
        return []
    names = [r["feed"] for r in mine]
    _mark(ctx, names, True, owner, only_own=False)
    try:
        results = {r.feed: r for r in run_feeds(ctx, names, run_ts)}
    finally:
        _mark(ctx, names, False, owner, only_own=True)
    out = []
    for r in mine:
        got = results.get(r["feed"])
        loaded = got is not None and got.status == "loaded"
        out.append((r["output_folder"], r["feed"], int(r["counter"]), "loaded" if loaded else got.status if got else "rejected",
                    got.row_count if loaded else None, got.new_counter if loaded else None))
    return out
