import datetime as dt

from pyspark.sql import functions as F

from lakeload.functions.render import plain_double, render_lines
from lakeload.operators.export import read_csv, render_csv


def test_edge_rows_render_as_the_line_format(spark):
    rows = [(1, "a"), (2, None), (None, "a"), (3, ""), (4, "null"), (5, "a, b"), (6, "a\nb")]
    df = spark.createDataFrame(rows, "id bigint, note string")
    got = [r.value for r in render_lines(df).collect()]
    assert got == ["1, a", "2, null", "null, a", "3, ", "4, null", "5, a, b", "6, a\nb"]


def test_doubles_are_plain_and_shortest(spark):
    vals = [1e7, 1.5e-5, 0.1, 123456789.125, -2.5e20, 1580.5, 1.0, -0.001, 1e-3, 9.999e6, 1.2345e22]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    got = [r[0] for r in df.select(plain_double(F.col("d"))).collect()]
    assert got == ["10000000.0", "0.000015", "0.1", "123456789.125", "-250000000000000000000.0",
                   "1580.5", "1.0", "-0.001", "0.001", "9999000.0", "12345000000000000000000.0"]
    for text, v in zip(got, vals):
        assert float(text) == v


def test_timestamps_drop_trailing_zeros(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 3, 33, 120000),), (dt.datetime(2024, 1, 2),)],
                               "t timestamp_ntz")
    assert [r.value for r in render_lines(df).collect()] == ["2024-01-01 00:03:33.12", "2024-01-02 00:00:00"]


def test_csv_round_trip_keeps_awkward_text(spark, workdir):
    # made-up values chosen to break naive CSV
    texts = [None, "", "null", "a,b", 'q"x', "line\nbreak", " pad ", "\\N", '""', "ü\r\nx", "NULL"]
    df = spark.createDataFrame([(i, t, dt.datetime(2024, 1, 1, 0, 0, 0, 123456)) for i, t in enumerate(texts)],
                               "id bigint, s string, t timestamp_ntz")
    render_csv(df, f"{workdir}/csv")
    back = read_csv(spark, f"{workdir}/csv", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
