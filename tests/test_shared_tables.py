"""Operators on the shared star-schema tables, with values worked out by hand from their dense keys."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lakeload.functions.render import render_lines
from lakeload.operators.extract import count_rows, date_window_extract, keyset_extract, offset_extract


def _t(spark, sf01, name):
    return spark.read.parquet(os.path.join(sf01, f"{name}.parquet"))


def test_offset_extract_of_orders(spark, sf01):
    out = offset_extract(_t(spark, sf01, "orders"), "o_orderkey", 10_000)
    keys = sorted(r[0] for r in out.select("o_orderkey").collect())
    assert keys == list(range(10_000, 15_000))


def test_keyset_extract_of_events(spark, sf01):
    assert keyset_extract(_t(spark, sf01, "events"), "event_id", 5999, 9999).count() == 4000


def test_render_lines_of_orders(spark, sf01):
    orders = _t(spark, sf01, "orders")
    first = render_lines(orders.where(F.col("o_orderkey") == 0)).collect()[0].value
    assert first == "0, 899, P, 112946.26, 1998-10-03 00:00:00, 5-LOW"
    assert render_lines(orders).count() == 15_000


def test_count_rows_of_lineitem(spark, sf01):
    assert count_rows(_t(spark, sf01, "lineitem")).collect()[0].row_count == 60_000


def test_date_windows_of_events_overlap_by_a_day(spark, sf01):
    events = _t(spark, sf01, "events")
    first = date_window_extract(events, "ts", dt.date(2024, 1, 10), dt.datetime(2024, 1, 15, 18, 30))
    assert first.count() == 2347
    nxt = date_window_extract(events, "ts", dt.date(2024, 1, 16), dt.datetime(2024, 1, 19, 18, 30))
    assert nxt.count() == 1686
    new = nxt.join(first.select("event_id"), "event_id", "left_anti")
    assert new.count() == 1355
