"""Extracting a run's rows from a source table.

- ``snapshot_extract``: every row (update and keyless feeds).
- ``offset_extract``: the rows beyond a row offset by ascending key rank.
- ``keyset_extract``: the rows above a saved key, up to a fixed upper key.
- ``date_window_extract``: the rows of a local-date window.

Offsets are resolved without sorting the table in one place: ``key_at_rank``
narrows the key range with approximate quantiles and exact range counts, and
the increment is then a plain filter on the key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.paths import DEFAULT_ZONE
from lakeload.functions.times import ntz_literal, window_bounds
from lakeload.sources.tables import resolve_column


def snapshot_extract(df: DataFrame, offset: int | None = None) -> DataFrame:
    """All rows and columns, repeats kept; the offset plays no part."""
    return df


def count_rows(df: DataFrame) -> DataFrame:
    """Exactly one row: ``row_count``, 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def _between(k: Column, lo, hi) -> Column:
    cond = k.isNotNull()
    if lo is not None:
        cond = cond & (k > F.lit(lo))
    if hi is not None:
        cond = cond & (k < F.lit(hi))
    return cond


def rank_search(df: DataFrame, key: str, rank: int, cuts: int = 128, max_rounds: int = 64,
                small_range: int = 10_000, total: int | None = None):
    """(value, rows below it, rows equal to it) of ``key`` at 1-based ascending ``rank``.

    Only non-null keys are ranked. Each round takes ``cuts`` approximate
    quantiles of the remaining key range and counts, in one small
    aggregation, the rows below, at and between the cuts. The rank then lies
    either on a cut (done) or strictly between two cuts, which becomes the
    next range. Results are exact; only the number of rounds depends on the
    quantiles' accuracy. Once the range holds at most ``small_range`` keys,
    those keys alone are sorted and read. The key column alone is persisted for the rounds. Returns None when
    ``rank`` exceeds the number of non-null keys.
    """
    if rank < 1:
        raise ValueError("rank starts at 1")
    keys = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        k = F.col("k")
        lo = hi = None
        below = 0  # rows with key <= lo
        probs = [i / (cuts + 1) for i in range(1, cuts + 1)]
        remaining = total  # non-null keys in (lo, hi), once known
        for _ in range(max_rounds):
            part = keys.where(_between(k, lo, hi))
            if remaining is not None and remaining <= small_range:
                # A bounded slice: pick the rank among its sorted keys directly.
                vals = [r[0] for r in part.orderBy(k).collect()]
                v = vals[rank - below - 1]
                return v, below + vals.index(v), vals.count(v)
            points = part.agg(F.percentile_approx(k, probs, 10_000)).first()[0]
            points = sorted(set(v for v in (points or []) if v is not None))
            if not points:
                return None
            arr = F.array(*[F.lit(c) for c in points])
            lt = F.size(F.filter(arr, lambda c: c < k))
            eq = F.size(F.filter(arr, lambda c: c <= k)) - lt
            # bucket 2j: strictly between cut j-1 and cut j; bucket 2j+1: equal to cut j
            hist = dict(part.groupBy((lt * 2 + eq).alias("b")).count().collect())
            acc = below
            for b in range(2 * len(points) + 1):
                cnt = hist.get(b, 0)
                if acc + cnt >= rank:
                    j = b // 2
                    if b % 2 == 1:
                        return points[j], acc, cnt
                    lo = points[j - 1] if j > 0 else lo
                    hi = points[j] if j < len(points) else hi
                    below, remaining = acc, cnt
                    break
                acc += cnt
            else:
                return None
        raise RuntimeError("key search did not converge")
    finally:
        keys.unpersist()


def key_at_rank(df: DataFrame, key: str, rank: int):
    """The value of ``key`` at 1-based ascending ``rank`` among its non-null values."""
    found = rank_search(df, key, rank)
    return None if found is None else found[0]


def _hash_of_rows(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def take_highest(df: DataFrame, key: str, m: int, n: int | None = None, nn: int | None = None) -> DataFrame:
    """Exactly ``m`` rows with the highest ``key``; every returned key >= every key left out.

    NULL keys rank lowest. Rows tied on the boundary key are chosen by a hash
    of their whole content, and identical rows are interchangeable, so the
    result is deterministic as a multiset even when one key holds a large
    share of the table.
    """
    k = F.col(key)
    if n is None or nn is None:
        n, nn = df.agg(F.count(F.lit(1)), F.count(k)).first()
    if m <= 0:
        return df.limit(0)
    if m >= n:
        return df
    if m >= nn:
        return df.where(k.isNotNull()).unionByName(
            _take_any(df.where(k.isNull()), m - nn, n - nn))
    b, n_below, t = rank_search(df, key, nn - m + 1, total=nn)  # b: lowest key that is taken
    above, ties = df.where(k > F.lit(b)), df.where(k == F.lit(b))
    need = m - (nn - n_below - t)
    if need >= t:
        return df.where(k >= F.lit(b))
    return above.unionByName(_take_any(ties, need, t))


def _take_any(rows: DataFrame, q: int, t: int) -> DataFrame:
    """``q`` of the ``t`` rows, chosen by content hash; copies of equal rows are interchangeable."""
    if q <= 0:
        return rows.limit(0)
    if q >= t:
        return rows
    cols = rows.columns
    hashed = rows.withColumn("_h", _hash_of_rows(rows))
    h_star, n_below, n_eq = rank_search(hashed, "_h", t - q + 1, total=t)
    over = hashed.where(F.col("_h") > F.lit(h_star)).drop("_h")
    rest = q - (t - n_below - n_eq)
    if rest <= 0:
        return over
    # Rows sharing one 64-bit content hash are, in practice, one distinct row.
    groups = (
        hashed.where(F.col("_h") == F.lit(h_star)).drop("_h")
        .groupBy(*[F.col(f"`{c}`") for c in cols]).count()
        .orderBy(*[F.col(f"`{c}`") for c in cols]).collect()
    )
    spark = rows.sparkSession
    parts = [over]
    for g in groups:
        if rest <= 0:
            break
        copies = min(rest, g["count"])
        rest -= copies
        vals = [_literal(g[c], rows.schema[c].dataType).alias(c) for c in cols]
        parts.append(spark.range(copies).select(*vals))
    return reduce(DataFrame.unionByName, parts)


def _literal(value, kind: T.DataType) -> Column:
    """A collected value as a column of its type; zoneless timestamps don't pass through any zone."""
    if isinstance(kind, T.TimestampNTZType) and value is not None:
        return ntz_literal(value)
    return F.lit(value).cast(kind)


def offset_extract(df: DataFrame, key: str, offset: int, n: int | None = None) -> DataFrame:
    """The ``max(n - offset, 0)`` rows of highest ascending key rank (rank > offset)."""
    key = resolve_column(df, key)
    if offset <= 0:
        return df
    nn = None
    if n is None:
        n, nn = df.agg(F.count(F.lit(1)), F.count(F.col(key))).first()
    return take_highest(df, key, max(n - offset, 0), n, nn)


def offset_boundary(df: DataFrame, key: str, k: int):
    """(n_rows, key at ascending rank k or None when k > n_rows)."""
    key = resolve_column(df, key)
    n = df.count()
    return n, (key_at_rank(df, key, k) if 1 <= k <= n else None)


def keyset_extract(df: DataFrame, key: str, after, upto) -> DataFrame:
    """Rows with ``after < key <= upto``; no lower bound when ``after`` is None."""
    k = F.col(resolve_column(df, key))
    cond = k <= F.lit(upto)
    if after is not None:
        cond = cond & (k > F.lit(after))
    return df.where(cond)


def date_window_extract(df: DataFrame, ts_col: str, from_date: dt.date, run_ts: dt.datetime,
                        zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rows whose time, seen in ``zone``, lies in [from_date 00:00, midnight after run_ts's day).

    Zoneless columns are read as UTC. The bounds are turned into UTC literals
    so the filter reaches the scan; NULL times are left out.
    """
    col = resolve_column(df, ts_col)
    lower, upper = window_bounds(from_date, run_ts, zone)
    c = F.col(col)
    if isinstance(df.schema[col].dataType, T.TimestampNTZType):
        lo, hi = ntz_literal(lower), ntz_literal(upper)
    else:
        lo = F.expr(f"TIMESTAMP '{lower.isoformat(sep=' ')}+00:00'")
        hi = F.expr(f"TIMESTAMP '{upper.isoformat(sep=' ')}+00:00'")
    return df.where((c >= lo) & (c < hi))


def partition_bounds(df: DataFrame, key: str, p: int = 16, accuracy: int = 100_000) -> list:
    """``p`` ascending ranges [lower, upper) of about n/p rows each (first lower and last upper open)."""
    k = F.col(resolve_column(df, key))
    probs = [i / p for i in range(1, p)]
    cuts = df.agg(F.percentile_approx(k, probs, accuracy)).first()[0] or []
    cuts = sorted(set(c for c in cuts if c is not None))
    if not cuts:  # empty table: one open range, the rest empty
        cuts = [0]
    # Fewer distinct cuts than needed (heavy keys): pad with empty ranges [c, c).
    edges = [None] + [cuts[0]] * (p - 1 - len(cuts)) + cuts + [None]
    return [(edges[i], edges[i + 1]) for i in range(p)]


def key_quantiles(df: DataFrame, group: str, key: str, probs=None, accuracy: int = 10_000) -> DataFrame:
    """Per group, approximate quantiles of ``key``: one row (group, q, key) per probability."""
    probs = probs or [round(i / 10, 1) for i in range(1, 10)]
    k = F.col(resolve_column(df, key))
    return (
        df.groupBy(group)
        .agg(F.percentile_approx(k, probs, accuracy).alias("_keys"))
        .select(group, F.posexplode("_keys").alias("_i", "key"))
        .select(group, F.element_at(F.array(*[F.lit(float(x)) for x in probs]), F.col("_i") + 1).alias("q"),
                F.col("key").cast("bigint").alias("key"))
    )


def grouped_rank_search(df: DataFrame, group: str, key: str, ranks: dict, cuts: int = 64,
                        small_range: int = 2_000, max_rounds: int = 64) -> dict:
    """``rank_search`` for many groups at once: {group: (value, below, equal)}.

    ``ranks`` maps each group value to a 1-based ascending rank of ``key``
    within that group. All groups advance together: each round is one grouped
    quantile pass and one grouped histogram pass over the persisted
    (group, key) pairs, with the per-group ranges and cuts joined in as small
    broadcast tables. A group whose remaining range holds at most
    ``small_range`` keys is finished from those keys alone.
    """
    spark = df.sparkSession
    pairs = df.select(F.col(group).alias("g"), F.col(key).alias("k")).where(
        F.col("k").isNotNull() & F.col("g").isin(*list(ranks))).persist(StorageLevel.MEMORY_AND_DISK)
    key_type = df.schema[key].dataType.simpleString()
    group_type = df.schema[group].dataType.simpleString() if group in df.columns else "string"
    try:
        state = {g: {"lo": None, "hi": None, "below": 0, "remaining": None} for g in ranks}
        found: dict = {}
        probs = [i / (cuts + 1) for i in range(1, cuts + 1)]
        for _ in range(max_rounds):
            open_groups = [g for g in ranks if g not in found and state[g] is not None]
            if not open_groups:
                break
            ranges = spark.createDataFrame(
                [(g, state[g]["lo"], state[g]["hi"]) for g in open_groups],
                f"g {group_type}, lo {key_type}, hi {key_type}")
            part = pairs.join(F.broadcast(ranges), "g").where(
                (F.col("lo").isNull() | (F.col("k") > F.col("lo")))
                & (F.col("hi").isNull() | (F.col("k") < F.col("hi"))))
            small = [g for g in open_groups
                     if state[g]["remaining"] is not None and state[g]["remaining"] <= small_range]
            if small:
                keys: dict = {}
                for r in part.where(F.col("g").isin(*small)).select("g", "k").collect():
                    keys.setdefault(r["g"], []).append(r["k"])
                for g in small:
                    vals = sorted(keys.get(g, []))
                    i = ranks[g] - state[g]["below"] - 1
                    if 0 <= i < len(vals):
                        v = vals[i]
                        found[g] = (v, state[g]["below"] + vals.index(v), vals.count(v))
                    else:
                        state[g] = None
            big = [g for g in open_groups if g not in small]
            if not big:
                continue
            bpart = part.where(F.col("g").isin(*big))
            q = {r["g"]: r["q"] for r in bpart.groupBy("g").agg(
                F.percentile_approx("k", probs, 10_000).alias("q")).collect()}
            cut_rows = []
            for g in big:
                pts = sorted(set(v for v in (q.get(g) or []) if v is not None))
                if not pts:
                    state[g] = None
                    continue
                state[g]["points"] = pts
                cut_rows.append((g, pts))
            if not cut_rows:
                continue
            cut_df = spark.createDataFrame(cut_rows, f"g {group_type}, cuts array<{key_type}>")
            k = F.col("k")
            lt = F.size(F.filter(F.col("cuts"), lambda c: c < k))
            eq = F.size(F.filter(F.col("cuts"), lambda c: c <= k)) - lt
            hist: dict = {}
            for r in bpart.join(F.broadcast(cut_df), "g").groupBy(
                    "g", (lt * 2 + eq).alias("b")).count().collect():
                hist.setdefault(r["g"], {})[r["b"]] = r["count"]
            for g, pts in cut_rows:
                st, h, rank = state[g], hist.get(g, {}), ranks[g]
                acc = st["below"]
                for b in range(2 * len(pts) + 1):
                    cnt = h.get(b, 0)
                    if acc + cnt >= rank:
                        j = b // 2
                        if b % 2 == 1:
                            found[g] = (pts[j], acc, cnt)
                        else:
                            st["lo"] = pts[j - 1] if j > 0 else st["lo"]
                            st["hi"] = pts[j] if j < len(pts) else st["hi"]
                            st["below"], st["remaining"] = acc, cnt
                        break
                    acc += cnt
                else:
                    state[g] = None
        return found
    finally:
        pairs.unpersist()
