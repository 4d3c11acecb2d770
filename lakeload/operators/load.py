"""Running feeds end to end, many at a time.

A load takes a set of feeds and one launch time. Per feed it validates the
settings, records the run's intent (counter, launch time, key bounds), and
then, for all feeds together:

1. one aggregation over each source gives row counts and highest keys;
2. a grouped rank search finds every offset feed's boundary key;
3. the sources are joined with a small table of per-feed plans and every
   run's lines are written in one partitioned write, each run's folder then
   moved to its dated path (an earlier attempt of the same run is replaced);
4. sidecars are written, one audit row per new file name is appended, and
   the state of the feeds whose counter still matches is advanced.

A retry finds the recorded intent and redoes the steps with the original
launch time, so it leaves exactly one data file, one audit row and one
advance. A launch time that already completed a run is reported, not rerun.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.feed import Feed, FeedRejected, blocking_codes, reasons_column
from lakeload.functions.paths import DEFAULT_ZONE, local_time
from lakeload.functions.render import line_column
from lakeload.functions.times import ntz_literal, window_bounds
from lakeload.operators.audit import AuditLog, audit_rows
from lakeload.operators.export import Lake, place_run_folder, write_sidecar
from lakeload.operators.extract import _take_any, grouped_rank_search
from lakeload.operators.state import StateStore
from lakeload.sources.tables import SourceCatalog, resolve_column

RESULT_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("counter", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("new_counter", T.LongType()),
    T.StructField("new_starting_point", T.LongType()),
])

ALL_FEEDS_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("status", T.StringType()),
    *RESULT_SCHEMA.fields[1:],
])

# Runs with intents that a plain load neither repeats nor reports as its own.
OTHER_RUNS = ("repair", "backfill")

STEPS = ("intent", "data", "sidecar", "audit", "state")


class SourceShrank(RuntimeError):
    """The source holds fewer rows than the feed's saved offset."""


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclasses.dataclass
class LoadContext:
    """Everything a load needs: settings, sources, the lake and the state and audit tables."""

    spark: SparkSession
    settings: DataFrame
    catalog: SourceCatalog
    lake: Lake
    state: StateStore
    audit: AuditLog
    work: str
    zone: str = DEFAULT_ZONE
    clock: Callable[[], dt.datetime] = _utc_now
    # One part file per run, for consumers that need it; each run then goes
    # through one task, so leave it off for large runs.
    single_file: bool = False

    @classmethod
    def create(cls, spark, settings, catalog, work: str, lake_prefix: str | None = None, **kw):
        """A context keeping the lake, state and audit under ``work``.

        ``lake_prefix`` (e.g. ``lake://``) is mapped to ``{work}/lake/``;
        without it, feed roots are used as storage paths.
        """
        lake = Lake({lake_prefix: f"{work}/lake/"} if lake_prefix else {})
        state = StateStore(spark, f"{work}/state")
        state.initialise(settings)
        return cls(spark, settings, catalog, lake, state, AuditLog(spark, f"{work}/audit"), work, **kw)


@dataclasses.dataclass
class RunResult:
    feed: str
    counter: int
    filename: str
    row_count: int
    new_counter: int
    new_starting_point: int | None
    status: str = "loaded"
    rows: DataFrame | None = None
    upto_key: int | None = None
    error: Exception | None = None

    def as_tuple(self):
        return (self.feed, self.counter, self.filename, self.row_count, self.new_counter,
                self.new_starting_point)


@dataclasses.dataclass(eq=False)
class _Plan:
    feed: Feed
    state: object
    intent: dict
    index: int
    key_col: str | None = None
    ts_col: str | None = None
    n: int = 0                 # rows in scope (offset: key <= upto)
    count: int | None = None   # rows this run exports
    boundary: object = None    # offset: lowest key taken
    include_boundary: bool = True
    ties: tuple | None = None  # offset: (need, tied) when only some boundary rows are taken

    @property
    def mode(self) -> str:
        return self.intent["mode"]


def _read_feeds(ctx: LoadContext, keys: list[str] | None):
    cols = ctx.settings.select("*", reasons_column(blocking_codes()).alias("_reasons"))
    if keys is not None:
        cols = cols.where(F.trim("feed").isin(*[k.strip() for k in keys]))
    rows = cols.collect()
    seen: dict[str, int] = {}
    for r in rows:
        seen[r["feed"].strip()] = seen.get(r["feed"].strip(), 0) + 1
    dup = [k for k, c in seen.items() if c > 1]
    if dup:
        raise ValueError(f"feed keys not unique after trimming: {dup[:5]}")
    return [(Feed.from_row(r, ctx.zone), list(r["_reasons"])) for r in rows]


def _load_intents(ctx: LoadContext) -> DataFrame:
    """Intents of plain loads, without those of stream batches and repairs."""
    return ctx.state.intents.read().where(~F.coalesce(F.col("mode").isin(*OTHER_RUNS) | F.col("mode").startswith("stream-"), F.lit(False)))


def _completed(feed: Feed, it, audits) -> RunResult:
    counter = int(it["counter"])
    a = audits.get(it["filename"])
    count = int(a["row_count"] or 0) if a is not None else 0
    sp = it["starting_point"]
    new_sp = sp if sp is None or feed.table_type == "update" else int(sp) + count
    return RunResult(feed.key, counter, it["filename"], count, counter + 1, new_sp)


def _not_loaded(feed: str, status: str, error: Exception | None = None) -> RunResult:
    return RunResult(feed, None, None, None, None, None, status, error=error)


def _resolve_columns(ctx: LoadContext, plans: list[_Plan]) -> list[tuple[_Plan, Exception]]:
    """Finds the source columns that each run filters on; returns the runs whose source lacks them."""
    failed = []
    for p in plans:
        try:
            src = ctx.catalog.rows(p.feed.table_name)
            if p.mode in ("offset", "key"):
                p.key_col = resolve_column(src, p.feed.key_column or "")
            elif p.mode == "date":
                p.ts_col = resolve_column(src, p.feed.ts_column or "")
        except KeyError as e:
            failed.append((p, e))
    return failed


def _stats(ctx: LoadContext, plans: list[_Plan]) -> dict:
    """Per (table, key column): rows, non-null keys and highest key, one aggregation per source."""
    out = {}
    by_source: dict[int, list[_Plan]] = {}
    sources = {}
    for p in plans:
        source = ctx.catalog.source_of(p.feed.table_name)
        sources.setdefault(id(source), source)
        by_source.setdefault(id(source), []).append(p)
    for sid, ps in by_source.items():
        base, tcol = sources[sid]
        key_cols = sorted({p.key_col for p in ps if p.key_col})
        group = [F.upper(F.col(tcol)).alias("_t")] if tcol else [F.lit("").alias("_t")]
        aggs = [F.count(F.lit(1)).alias("_n")]
        for kc in key_cols:
            aggs += [F.count(F.col(kc)).alias(f"_nn_{kc}"), F.max(F.col(kc)).alias(f"_mx_{kc}")]
        rows = ctx.catalog.only([p.feed.table_name for p in ps]) if tcol else base
        for r in rows.groupBy(*group).agg(*aggs).collect():
            out[(sid, r["_t"])] = r.asDict()
    return {"by_source": by_source, "sources": sources, "values": out}


def _plan_runs(ctx: LoadContext, plans: list[_Plan], stats: dict, rejected: list) -> list[_Plan]:
    """Fixes counts and offset boundaries; drops feeds whose source shrank."""
    vals = stats["values"]
    keep = []
    offset = []
    for p in plans:
        tcol = ctx.catalog.source_of(p.feed.table_name)[1]
        tag = p.feed.table_name.strip().upper() if tcol else ""
        v = vals.get((_sid(stats, p), tag)) or {}
        n_all = int(v.get("_n", 0) or 0)
        if p.mode in ("snapshot", "keyless"):
            p.n = p.count = n_all
        elif p.mode == "offset":
            upto = p.intent["upto_key"]
            p.n = int(v.get(f"_nn_{p.key_col}", 0) or 0) if upto is not None else 0
            if upto is not None and upto != v.get(f"_mx_{p.key_col}"):
                p.n = (ctx.catalog.rows(p.feed.table_name)
                       .where(F.col(p.key_col) <= F.lit(upto)).count())
            s = int(p.state["starting_point"])
            if p.n < s:
                rejected.append((p, SourceShrank(f"{p.feed.key}: {p.n} rows, offset {s}")))
                continue
            p.count = p.n - s
            if 0 < s and p.count > 0:
                offset.append(p)
        keep.append(p)
    offset = _without_saved_boundary(ctx, offset, stats)
    # Boundary keys: one grouped search per layer of feeds with distinct tables.
    while offset:
        layer, rest, seen = [], [], set()
        for p in offset:
            t = (_sid(stats, p), p.feed.table_name.strip().upper(), p.key_col)
            (rest if t in seen else layer).append(p)
            seen.add(t)
        by_src: dict = {}
        for p in layer:
            by_src.setdefault((_sid(stats, p), p.key_col), []).append(p)
        for (sid, kc), ps in by_src.items():
            base, tcol = stats["sources"][sid]
            uptos = {_tag(ctx, p): p.intent["upto_key"] for p in ps}
            g = F.upper(F.col(tcol)) if tcol else F.lit("")
            own = ctx.catalog.only([p.feed.table_name for p in ps]) if tcol else base
            scoped = own.select(g.alias("_t"), F.col(kc).alias("_k"))
            lim = ctx.spark.createDataFrame(list(uptos.items()), f"_t string, _u {base.schema[kc].dataType.simpleString()}")
            scoped = scoped.join(F.broadcast(lim), "_t").where(F.col("_k") <= F.col("_u"))
            ranks = {_tag(ctx, p): int(p.state["starting_point"]) + 1 for p in ps}
            found = grouped_rank_search(scoped, "_t", "_k", ranks)
            for p in ps:
                b, below, t = found[_tag(ctx, p)]
                p.boundary = b
                need = p.count - (p.n - below - t)
                if need < t:
                    p.include_boundary = False
                    p.ties = (need, t)
        offset = rest
    return keep


def _without_saved_boundary(ctx: LoadContext, plans: list[_Plan], stats: dict) -> list[_Plan]:
    """Takes the saved high key as boundary wherever exactly the loaded rows lie up to it; returns the other runs.

    That is the usual case. One count of keys then replaces the rank search.
    """
    by_key: dict = {}
    for p in plans:
        if p.state["high_key"] is not None:
            by_key.setdefault((_sid(stats, p), p.key_col), []).append(p)
    fits = set()
    for (sid, kc), ps in by_key.items():
        base, tcol = stats["sources"][sid]
        if not isinstance(base.schema[kc].dataType, T.IntegralType):
            continue
        high = F.broadcast(ctx.spark.createDataFrame([(p.index, _tag(ctx, p), p.state["high_key"]) for p in ps], "_r int, _t string, _h bigint"))
        own = ctx.catalog.only([p.feed.table_name for p in ps]) if tcol else base
        found = own.select((F.upper(tcol) if tcol else F.lit("")).alias("_t"), F.col(kc).alias("_k")).join(high, "_t").where("_k <= _h")
        loaded = {r["_r"]: r["n"] for r in found.groupBy("_r").agg(F.count("*").alias("n")).collect()}
        for p in ps:
            if loaded.get(p.index, 0) == int(p.state["starting_point"]):
                p.boundary, p.include_boundary = p.state["high_key"], False
                fits.add(p.index)
    return [p for p in plans if p.index not in fits]


def _bounds(base: DataFrame, ps: list[_Plan], zone: str) -> Column:
    """What all rows of the runs have in common, as a filter that reaches the scan: the widest key or time bounds."""
    if all(p.mode == "offset" and p.boundary is not None for p in ps) and len({p.key_col for p in ps}) == 1:
        k = F.col(ps[0].key_col)
        return (k >= F.lit(min(p.boundary for p in ps))) & (k <= F.lit(max(p.intent["upto_key"] for p in ps)))
    if all(p.mode == "date" for p in ps) and len({p.ts_col for p in ps}) == 1 and isinstance(base.schema[ps[0].ts_col].dataType, T.TimestampNTZType):
        windows = [window_bounds(p.state["from_date"], p.intent["run_ts"], zone) for p in ps]
        ts = F.col(ps[0].ts_col)
        return (ts >= ntz_literal(min(lo for lo, _ in windows))) & (ts < ntz_literal(max(hi for _, hi in windows)))
    return F.lit(True)


def _tag(ctx: LoadContext, p: _Plan) -> str:
    """The value naming the feed's table within its source ("" for a table of its own)."""
    return p.feed.table_name.strip().upper() if ctx.catalog.source_of(p.feed.table_name)[1] else ""


def _sid(stats: dict, p: _Plan) -> int:
    for sid, ps in stats["by_source"].items():
        if any(q is p for q in ps):
            return sid
    raise KeyError(p.feed.key)


def _pick(name_col: str, names: set[str]) -> Column:
    """Value of the column named by ``name_col`` in each plan row."""
    expr = None
    for n in sorted(names):
        expr = (F.when(F.col(name_col) == n, F.col(f"`{n}`")) if expr is None
                else expr.when(F.col(name_col) == n, F.col(f"`{n}`")))
    return expr if expr is not None else F.lit(None)


def _lines_for_source(ctx: LoadContext, base: DataFrame, tcol: str | None, ps: list[_Plan]):
    """(run index, line) for every run reading ``base``, through one join with the plans."""
    key_cols = {p.key_col for p in ps if p.key_col and p.mode == "offset"}
    ts_cols = {p.ts_col for p in ps if p.mode == "date"}
    key_type = "bigint"
    if key_cols:
        key_type = base.schema[sorted(key_cols)[0]].dataType.simpleString()
    rows = []
    for p in ps:
        lo = hi = None
        if p.mode == "date":
            lo, hi = window_bounds(p.state["from_date"], p.intent["run_ts"], ctx.zone)
        rows.append((p.index, p.feed.table_name.strip().upper() if tcol else "", p.mode,
                     p.key_col if p.mode == "offset" else None, p.ts_col,
                     p.intent["upto_key"] if p.mode == "offset" else None,
                     p.boundary, p.include_boundary, p.count, lo, hi))
    plan_schema = (
        f"_r int, _t string, _mode string, _kc string, _tc string, _upto {key_type}, _b {key_type}, "
        "_incl boolean, _cnt bigint, _lo timestamp_ntz, _hi timestamp_ntz")
    plan = ctx.spark.createDataFrame(rows, plan_schema)
    base = (ctx.catalog.only([p.feed.table_name for p in ps]) if tcol else base).where(_bounds(base, ps, ctx.zone))
    if tcol:
        # the plan table has one row per run: a proven size bound for the broadcast
        j = base.withColumn("_t", F.upper(F.col(tcol))).join(F.broadcast(plan), "_t")
    else:
        # a table of its own: each run's plan values become literal columns of its rows
        j = reduce(DataFrame.unionByName, [
            base.select("*", *[F.lit(v).cast(f.dataType).alias(f.name)
                               for v, f in zip(r, plan.schema.fields)]) for r in rows])
    k = _pick("_kc", key_cols)
    ts = _pick("_tc", ts_cols)
    if ts_cols and not all(isinstance(base.schema[c].dataType, T.TimestampNTZType) for c in ts_cols):
        ts = ts.cast("timestamp_ntz")
    keep = (
        F.col("_mode").isin("snapshot", "keyless")
        | ((F.col("_mode") == "offset") & (F.col("_cnt") > 0) & (k <= F.col("_upto"))
           & (F.col("_b").isNull() | (k > F.col("_b")) | ((k == F.col("_b")) & F.col("_incl"))))
        | ((F.col("_mode") == "date") & (ts >= F.col("_lo")) & (ts < F.col("_hi")))
    )
    # lines are rendered only for the rows a run keeps
    lines = j.where(keep).select("_r", line_column(base).alias("value"))
    ties = []
    for p in ps:
        if p.ties:
            need, t = p.ties
            tied = ctx.catalog.rows(p.feed.table_name).where(F.col(p.key_col) == F.lit(p.boundary))
            ties.append(_take_any(tied, need, t).select(F.lit(p.index).alias("_r"),
                                                        line_column(base).alias("value")))
    return reduce(DataFrame.unionByName, [lines] + ties)


def _date_counts(ctx: LoadContext, plans: list[_Plan]) -> None:
    """Rows of every date-window run, one conditional count per run in one pass per source."""
    by_src: dict = {}
    for p in plans:
        if p.mode == "date":
            by_src.setdefault(id(ctx.catalog.source_of(p.feed.table_name)), []).append(p)
    for ps in by_src.values():
        base, tcol = ctx.catalog.source_of(ps[0].feed.table_name)
        conds = []
        for p in ps:
            lo, hi = window_bounds(p.state["from_date"], p.intent["run_ts"], ctx.zone)
            ts = F.col(p.ts_col)
            if not isinstance(base.schema[p.ts_col].dataType, T.TimestampNTZType):
                ts = ts.cast("timestamp_ntz")
            c = (ts >= ntz_literal(lo)) & (ts < ntz_literal(hi))
            if tcol:
                c = c & (F.upper(F.col(tcol)) == p.feed.table_name.strip().upper())
            conds.append(F.count_if(c).alias(f"_c{p.index}"))
        r = base.agg(*conds).first()
        for p in ps:
            p.count = int(r[f"_c{p.index}"])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


FS_THREADS = 8


def _parallel(fn, items) -> None:
    """Runs file system calls on a few driver threads (they are metadata operations, not data)."""
    with ThreadPoolExecutor(max_workers=FS_THREADS) as pool:
        list(pool.map(fn, items))


def _run_id(intent: dict) -> str:
    return f"{intent['feed']}|{intent['counter']}|{intent['filename']}"


def _place_runs(ctx: LoadContext, staging: str, plans: list[_Plan]) -> list[tuple[_Plan, Exception]]:
    """Moves each run's staged folder to its data path, replacing an earlier attempt of the run.

    Returns the runs whose path is taken by something else; the others are in place.
    """
    jvm = ctx.spark.sparkContext._jvm
    blocked = []

    def place(p: _Plan) -> None:
        staged = f"{staging}/_r={p.index}"
        src, fs = _fs(ctx.spark, staged)
        if not fs.exists(src):  # an empty run still gets its folder
            fs.mkdirs(src)
            fs.create(jvm.org.apache.hadoop.fs.Path(src, "part-00000.txt"), True).close()
        fs.create(jvm.org.apache.hadoop.fs.Path(src, "_SUCCESS"), True).close()
        try:
            place_run_folder(ctx.spark, staged, ctx.lake.physical(p.intent["filename"]), _run_id(p.intent))
        except FileExistsError as e:
            blocked.append((p, e))

    _parallel(place, plans)
    root, fs = _fs(ctx.spark, staging)
    if fs.exists(root):
        fs.delete(root, True)
    return blocked


def _feed_rows(ctx: LoadContext, p: _Plan) -> DataFrame:
    """The rows a planned run exports, as a DataFrame of the source's columns."""
    rows = ctx.catalog.rows(p.feed.table_name)
    if p.mode in ("snapshot", "keyless"):
        return rows
    if p.mode == "date":
        lo, hi = window_bounds(p.state["from_date"], p.intent["run_ts"], ctx.zone)
        ts = F.col(p.ts_col)
        if not isinstance(rows.schema[p.ts_col].dataType, T.TimestampNTZType):
            ts = ts.cast("timestamp_ntz")
        return rows.where((ts >= ntz_literal(lo)) & (ts < ntz_literal(hi)))
    k = F.col(p.key_col)
    if p.mode == "key":
        upto, after = p.intent["upto_key"], p.intent["after_key"]
        if upto is None:
            return rows.limit(0)
        cond = k <= F.lit(upto)
        return rows.where(cond & (k > F.lit(after)) if after is not None else cond)
    if not p.count:
        return rows.limit(0)
    scope = rows.where(k <= F.lit(p.intent["upto_key"]))
    if p.boundary is None:
        return scope
    if p.include_boundary:
        return scope.where(k >= F.lit(p.boundary))
    if p.ties is None:
        return scope.where(k > F.lit(p.boundary))
    need, t = p.ties
    return scope.where(k > F.lit(p.boundary)).unionByName(
        _take_any(rows.where(k == F.lit(p.boundary)), need, t))


def audit_runs(ctx: LoadContext, runs: list[tuple[Feed, dict, int]]) -> None:
    """Appends the audit row of each finished run: its feed, its intent and its number of rows."""
    now = local_time(ctx.clock(), ctx.zone)
    rows = []
    for feed, intent, count in runs:
        start = local_time(intent["run_ts"], ctx.zone)
        rows.append((feed.key, int(intent["counter"]), intent["filename"], int(count), start, max(now, start),
                     int(intent["counter"]) > 1 and feed.table_type != "update", [{"name": n, "value": v} for n, v in feed.metadata]))
    ctx.audit.append(audit_rows(ctx.spark.createDataFrame(rows, (
        "feed string, counter bigint, filename string, row_count bigint, start_ts timestamp_ntz, "
        "end_ts timestamp_ntz, incremental boolean, metadata array<struct<name:string,value:string>>"))))


def run_feeds(ctx: LoadContext, keys: list[str] | None, run_ts: dt.datetime, mode: str | None = None,
              on_step: Callable[[str], None] | None = None,
              upto: dict | None = None, resolved=None) -> list[RunResult]:
    """Loads the feeds ``keys`` (all feeds when None) once for launch time ``run_ts`` (UTC).

    Returns one result per feed. Feeds whose settings or state forbid a load
    have status ``rejected``; those whose source lacks the key or time column,
    or whose data path holds something else, have status ``failed`` and their
    ``error``. Neither stops the other feeds.
    ``mode`` overrides the load mode the settings imply (``"key"`` loads by
    saved high key). ``on_step`` is called after each committed step.
    ``upto`` caps the upper key of new offset or key runs per feed key;
    ``resolved`` passes feeds already read with ``_read_feeds``.
    """
    step = on_step or (lambda name: None)
    spark = ctx.spark
    ctx.catalog.refresh()
    feeds = resolved if resolved is not None else _read_feeds(ctx, keys)
    wanted = [f.key for f, _ in feeds]
    cur = {r["feed"]: r for r in ctx.state.current().where(F.col("feed").isin(*wanted)).collect()}
    # Of all past intents only those of this launch time and of the feeds' present states matter.
    now_at = [f"{r['version']} {k}" for k, r in cur.items()]
    intents = {}
    for r in _load_intents(ctx).where(F.col("feed").isin(*wanted) & (
            (F.col("run_ts") == ntz_literal(run_ts)) | F.concat_ws(" ", "version", "feed").isin(*now_at))).collect():
        intents.setdefault((r["feed"], r["counter"], r["version"]), r.asDict())
    by_key = {r["feed"] for r in ctx.state.by_key.read().where(F.col("feed").isin(*wanted)).collect()}
    audits = None
    results: dict[str, RunResult] = {}
    plans: list[_Plan] = []
    new_intents = []
    rejected: list = []
    for feed, reasons in feeds:
        if reasons:
            results[feed.key] = _not_loaded(feed.key, "rejected")
            continue
        st = cur.get(feed.key)
        if st is None:
            results[feed.key] = _not_loaded(feed.key, "rejected")
            continue
        counter = int(st["counter"])
        done = [it for (k, c, _), it in intents.items()
                if k == feed.key and c < counter and it["run_ts"] == run_ts]
        if done and audits is None:
            audits = {r["filename"]: r for r in ctx.audit.read().where(F.col("filename").isin(
                *[it["filename"] for it in intents.values()])).collect()}
        done = [it for it in done if it["filename"] in audits]  # a run that was rolled back has no audit row
        if done:
            results[feed.key] = _completed(feed, done[0], audits)
            continue
        keyed = feed.mode == "offset" and feed.key in by_key and st["high_key"] is not None
        m = mode or ("key" if keyed else feed.mode)
        if m == "date" and st["from_date"] is None:
            results[feed.key] = _not_loaded(feed.key, "rejected")
            continue
        # only an intent of this very state: counters start again after a backfill, versions never do
        it = intents.get((feed.key, counter, st["version"]))
        if it is None:
            it = {"feed": feed.key, "counter": counter, "run_ts": run_ts,
                  "filename": feed.data_path(counter, run_ts), "mode": m,
                  "after_key": st["high_key"] if m == "key" else None, "upto_key": None, "version": st["version"],
                  "starting_point": st["starting_point"]}
            new_intents.append(it)
        plans.append(_Plan(feed, st, it, len(plans)))
    for p, error in _resolve_columns(ctx, plans):
        results[p.feed.key] = _not_loaded(p.feed.key, "failed", error)
        plans.remove(p)
        new_intents = [it for it in new_intents if it is not p.intent]
    if not plans:
        return [results[f.key] for f, _ in feeds]
    stats = _stats(ctx, plans)
    for it in new_intents:  # fix the upper key before anything is read
        p = next(q for q in plans if q.intent is it)
        if it["mode"] in ("offset", "key") and p.key_col:
            v = stats["values"].get((_sid(stats, p), p.feed.table_name.strip().upper()
                                     if ctx.catalog.source_of(p.feed.table_name)[1] else ""), {})
            it["upto_key"] = v.get(f"_mx_{p.key_col}")
            if upto and p.feed.key in upto and it["upto_key"] is not None:
                it["upto_key"] = min(it["upto_key"], upto[p.feed.key])
    plans = _plan_runs(ctx, plans, stats, rejected)
    # a rejected feed leaves no intent: its next load must see its source afresh
    started = [it for it in new_intents if any(p.intent is it for p in plans)]
    if started:
        ctx.state.record_intents(started)
    step("intent")
    for p, _err in rejected:
        results[p.feed.key] = _not_loaded(p.feed.key, "rejected")
    if not plans:
        return [results[f.key] for f, _ in feeds]
    _date_counts(ctx, plans)
    key_plans = [p for p in plans if p.mode == "key"]
    for p in key_plans:
        p.count = _feed_rows(ctx, p).count()
    # 3. every run's lines in one partitioned write, then placed at their paths
    staging = f"{ctx.work}/staging/{uuid.uuid4().hex}"
    parts = []
    for sid, ps in stats["by_source"].items():
        ps = [p for p in ps if p in plans and p.mode != "key"]
        if ps:
            base, tcol = stats["sources"][sid]
            parts.append(_lines_for_source(ctx, base, tcol, ps))
    for p in key_plans:
        rows = _feed_rows(ctx, p)
        parts.append(rows.select(F.lit(p.index).alias("_r"), line_column(rows).alias("value")))
    lines = reduce(DataFrame.unionByName, parts)
    if ctx.single_file:
        lines = lines.repartition("_r")
    lines.write.mode("errorifexists").partitionBy("_r").text(staging)
    for p, error in _place_runs(ctx, staging, plans):
        results[p.feed.key] = _not_loaded(p.feed.key, "failed", error)
        plans.remove(p)
    step("data")
    if not plans:
        return [results[f.key] for f, _ in feeds]
    sidecars = {ctx.lake.physical(p.feed.sidecar_path): ctx.catalog.rows(p.feed.table_name).schema
                for p in plans}
    _parallel(lambda kv: write_sidecar(spark, kv[1], kv[0]), list(sidecars.items()))
    step("sidecar")
    audit_runs(ctx, [(p.feed, p.intent, p.count) for p in plans])
    step("audit")
    adv = []
    for p in plans:
        upto = p.intent["upto_key"] if (p.count and p.mode in ("offset", "key")) else None
        adv.append((p.feed.key, int(p.intent["counter"]), int(p.count),
                    local_time(p.intent["run_ts"], ctx.zone).date(), upto))
    ctx.state.advance(spark.createDataFrame(
        adv, "feed string, counter bigint, row_count bigint, run_date date, upto_key bigint"))
    step("state")
    for p in plans:
        sp = int(p.state["starting_point"])
        new_sp = sp if p.feed.table_type == "update" else sp + int(p.count)
        upto = p.intent["upto_key"] if (p.count and p.mode in ("offset", "key")) else None
        results[p.feed.key] = RunResult(p.feed.key, int(p.intent["counter"]), p.intent["filename"],
                                        int(p.count), int(p.intent["counter"]) + 1, new_sp,
                                        rows=_feed_rows(ctx, p), upto_key=upto)
    return [results[f.key] for f, _ in feeds]


def run_load(ctx: LoadContext, feed_key: str, run_ts: dt.datetime, mode: str | None = None,
             on_step: Callable[[str], None] | None = None, upto=None) -> RunResult:
    """Runs one feed once for launch time ``run_ts`` (UTC); raises when the feed is rejected."""
    feeds = _read_feeds(ctx, [feed_key])
    if not feeds:
        raise KeyError(f"no feed {feed_key!r}")
    feed, reasons = feeds[0]
    if reasons:
        raise FeedRejected(feed.key, reasons)
    caps = {feed.key: upto} if upto is not None else None
    r = run_feeds(ctx, [feed_key], run_ts, mode, on_step, caps, resolved=feeds)[0]
    if r.error is not None:
        raise r.error
    if r.status != "loaded":
        raise FeedRejected(feed.key, ["source_shrank_or_bad_cursor"])
    return r


def resume_load(ctx: LoadContext, feed_key: str, run_ts: dt.datetime,
                on_step: Callable[[str], None] | None = None) -> RunResult:
    """Finishes the feed's latest recorded run, with its recorded launch time.

    A run whose state already advanced is reported from its audit row;
    otherwise its intent is reused. Without any recorded run, runs at ``run_ts``.
    """
    key = feed_key.strip()
    last = _load_intents(ctx).where(F.col("feed") == key).orderBy(F.desc_nulls_last("version"), F.desc("counter")).take(1)
    ts = last[0]["run_ts"] if last else run_ts
    return run_load(ctx, key, ts, mode=last[0]["mode"] if last else None, on_step=on_step)


def run_all_feeds(ctx: LoadContext, run_ts: dt.datetime) -> list[tuple]:
    """Every feed once for ``run_ts``: (feed, status, counter, filename, rows, new counter, new offset)."""
    out = []
    for r in run_feeds(ctx, None, run_ts):
        if r.status == "loaded":
            out.append((r.feed, "loaded") + r.as_tuple()[1:])
        else:
            out.append((r.feed, r.status, None, None, None, None, None))
    return out
