import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.operators.extract import (date_window_extract, grouped_rank_search, key_at_rank,
                                        keyset_extract, offset_extract, partition_bounds, rank_search)


def _frame(spark, keys):
    return spark.createDataFrame([(k, f"v{i}") for i, k in enumerate(keys)], "k bigint, v string")


def test_rank_search_matches_sorting(spark):
    rnd = random.Random(7)
    keys = [rnd.randint(0, 500) for _ in range(30_000)] + [42] * 9_000  # one heavy key
    df = _frame(spark, keys)
    s = sorted(keys)
    for rank in (1, 2, 777, 15_000, 20_000, len(keys)):
        v, below, eq = rank_search(df, "k", rank, small_range=100)
        assert v == s[rank - 1]
        assert below == sum(1 for x in keys if x < v) and eq == keys.count(v)
    assert key_at_rank(df, "k", len(keys) + 1) is None


def test_grouped_rank_search(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.randint(0, 10_000)) for g in ("a", "b", "c") for _ in range(5_000)]
    df = spark.createDataFrame(rows, "g string, k bigint")
    ranks = {"a": 1, "b": 2_500, "c": 5_000}
    found = grouped_rank_search(df, "g", "k", ranks, small_range=50)
    for g, r in ranks.items():
        ks = sorted(k for gg, k in rows if gg == g)
        assert found[g][0] == ks[r - 1]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=0, max_size=60), st.integers(0, 70))
def test_offset_extract_takes_the_newest_rows(spark, keys, offset):
    rows = [(k, f"v{i % 3}") for i, k in enumerate(keys)]  # repeats and exact duplicates
    df = spark.createDataFrame(rows, "k bigint, v string")
    out = offset_extract(df, "k", offset).collect()
    assert len(out) == max(len(rows) - offset, 0)
    taken = sorted((r.k, r.v) for r in out)
    left = list(rows)
    for t in taken:
        left.remove(t)  # a sub-multiset of the input
    if taken and left:
        assert min(k for k, _ in taken) >= max(k for k, _ in left)


def test_offset_zero_and_beyond(spark):
    df = _frame(spark, [1, 2, 3])
    assert offset_extract(df, "k", 0).count() == 3
    assert offset_extract(df, "k", 5).count() == 0


def test_keyset_bounds(spark):
    df = _frame(spark, list(range(1, 11)))
    assert sorted(r.k for r in keyset_extract(df, "k", 3, 7).collect()) == [4, 5, 6, 7]
    assert sorted(r.k for r in keyset_extract(df, "k", None, 2).collect()) == [1, 2]


def test_date_window_uses_local_midnights(spark):
    t = [dt.datetime(2024, 1, 9, 18, 29), dt.datetime(2024, 1, 9, 18, 30),  # 23:59 and 00:00 IST
         dt.datetime(2024, 1, 15, 18, 29, 59), dt.datetime(2024, 1, 15, 18, 30), None]
    df = spark.createDataFrame([(x,) for x in t], "ts timestamp_ntz")
    run_ts = dt.datetime(2024, 1, 15, 12, 0)  # 15 January in IST
    got = sorted(r.ts for r in date_window_extract(df, "ts", dt.date(2024, 1, 10), run_ts).collect())
    assert got == [dt.datetime(2024, 1, 9, 18, 30), dt.datetime(2024, 1, 15, 18, 29, 59)]


def test_partition_bounds_cover_and_balance(spark):
    rnd = random.Random(5)
    keys = [rnd.randint(0, 1_000_000) for _ in range(20_000)]
    df = _frame(spark, keys)
    p = 16
    ranges = partition_bounds(df, "k", p)
    assert len(ranges) == p and ranges[0][0] is None and ranges[-1][1] is None
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi == lo
    for lo, hi in ranges:
        n = sum(1 for k in keys if (lo is None or k >= lo) and (hi is None or k < hi))
        assert 0.5 * len(keys) / p <= n <= 1.5 * len(keys) / p


def test_partition_bounds_with_few_keys(spark):
    ranges = partition_bounds(_frame(spark, [5] * 100 + [6]), "k", 8)
    assert len(ranges) == 8 and ranges[0][0] is None and ranges[-1][1] is None


def test_extract_plans_push_filters(spark, sf01):
    pm = spark.read.parquet(f"{sf01}/plant_messages.parquet")
    plan = keyset_extract(pm, "msg_id", 10, 20)._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    for f in ("IsNotNull(msg_id)", "GreaterThan(msg_id,10)", "LessThanOrEqual(msg_id,20)"):
        assert f in pushed
    plan = date_window_extract(pm, "logged_at", dt.date(2024, 1, 10), dt.datetime(2024, 1, 20)
                               )._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(logged_at" in plan and "LessThan(logged_at" in plan
    for p in (plan,):
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
