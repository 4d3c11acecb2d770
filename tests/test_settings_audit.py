"""Settings validation codes and raw audit cleaning, on made-up rows."""

import datetime as dt

import pytest

from lakeload import jobs
from lakeload.operators.audit import audit_clean
from lakeload.plans.feeds import clean_feeds, validate_feed_settings

COLS = ("feed string, root string, output_folder string, db_password string, table_schema string, "
        "table_name string, table_type string, key_column string, url string, from_date string, "
        "ts_column string, counter bigint, starting_point bigint")


def test_validation_codes(spark):
    # made-up settings; the passwords are placeholders
    rows = [
        ("OK", "r/", "f/", "pw", "S", "T", "append", "ID", None, None, None, 1, 0),
        (" PAD", "r", "f", None, "S", "t-1", "Append", None, " u ", "2024-01-05", None, 0, -1),
        ("DATE", "r/", "f/", "pw", "S", "T", "update", "", " u ", "02/30/2024", "TS", 3, 0),
    ]
    df = spark.createDataFrame(rows, COLS)
    got = {r.feed: r.reasons for r in validate_feed_settings(df).collect()}
    assert got == {
        " PAD": ["bad_counter", "bad_from_date", "bad_name", "bad_table_type", "folder_slash", "no_password",
                 "no_ts_column", "null_key_column", "padded_key", "root_slash"],
        "DATE": ["bad_from_date"],
    }
    assert [r.feed for r in clean_feeds(df).collect()] == ["OK"]


def test_audit_clean_keeps_one_typed_row_per_file(spark):
    f = "lake://zone/A/2024.01.05/18/T-3"
    raw = spark.createDataFrame([
        (f, "2024-01-05 18:55:00", "YES", "Yes", "no", "2024-01-05 18:55:00", None),
        (f, "2024-01-05 18:55:00", "Yes", "Yes", "No", "2024-01-05 18:55:00", "2024-01-05 19:00:00"),
        (f, "2024-01-05 18:55:00", "Yes", "Yes", "No", "2024-01-05 18:55:00", "2024-01-05 19:00:00"),
        ("override.txt", "x", "Yes", "Yes", "No", "x", None),
        ("lake://zone/B/2024.01.06/01/U-1", "not a time", "maybe", "Yes", "No", "bad", None),
    ], "filename string, load_date_time string, is_incremental string, is_batch string, is_real_time string, "
       "start_date string, end_date string")
    got = {r.filename: r for r in audit_clean(raw).collect()}
    assert set(got) == {f, "lake://zone/B/2024.01.06/01/U-1"}
    a = got[f]
    assert (a.folder, a.table_name, a.counter) == ("A/", "T", 3)
    assert a.end_date == dt.datetime(2024, 1, 5, 19, 0) and a.is_incremental is True
    b = got["lake://zone/B/2024.01.06/01/U-1"]
    assert b.start_date is None and b.is_incremental is None


def test_feed_of_mode_takes_another_feed_where_the_usual_one_is_missing(spark):
    columns = "feed string, table_name string, table_type string, key_column string, url string, from_date string, ts_column string"
    rows = [("A", "T1", "append", "", None, None, None), ("B ", "t2", "append", "", None, None, None), ("C", "T2", "append", "k", None, None, None),
            ("D", "T1", "append", "k", "x", "01/02/2024", "t"), ("E", "T2", "append", "k", "x", "2024", "t")]
    settings = spark.createDataFrame(rows, columns).selectExpr(
        "*", "'r/' AS root", "'o/' AS output_folder", "'S' AS table_schema", "'' AS db_password", "1L AS counter", "0L AS starting_point")
    messages = spark.createDataFrame([("T1",), ("T2",), ("T2",)], "source_table string")
    assert jobs.feed_of_mode(settings, messages, "keyless", "A") == "A"
    assert jobs.feed_of_mode(settings, messages, "keyless", "gone") == "B"
    assert jobs.feed_of_mode(settings, messages, "date", "gone") == "D"
    with pytest.raises(KeyError):
        jobs.feed_of_mode(settings, messages, "snapshot", "gone")
