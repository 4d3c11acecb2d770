"""Lake reports on a few made-up lines and sidecars."""

from lakeload.plans.lake import counter_gaps, lake_readback, line_integrity_check, snapshot_diff

ROOT = "lake://zone/"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, value string")


def test_readback_splits_and_quarantines(spark):
    f = ROOT + "A/2024.01.01/05/T-1"
    lines = _lines(spark, [(f, "1, x, null"), (f, "2, a, b, c"), (f, "3, , z"), (f, "b")])
    sidecars = _lines(spark, [(ROOT + "schemas/A/T", "ID, NOTE, V")])
    parsed, quarantine = lake_readback(lines, sidecars, "T")
    assert sorted(r.fields for r in parsed.collect()) == [["1", "x", None], ["3", "", "z"]]
    assert sorted((r.value, r.n_fields) for r in quarantine.collect()) == [("2, a, b, c", 4), ("b", 1)]
    check = line_integrity_check(lines, sidecars).collect()[0]
    assert (check.has_sidecar, check.n_lines, check.n_good, check.n_bad) == (True, 4, 2, 2)


def test_counter_gaps_between_first_and_last(spark):
    lines = _lines(spark, [(ROOT + "A/2024.01.01/05/T-1", "x"), (ROOT + "A/2024.01.02/05/T-4", "x")])
    audit = spark.createDataFrame([(ROOT + "A/2024.01.03/05/T-6",), ("override.txt",)], "filename string")
    got = sorted(r.missing_counter for r in counter_gaps(audit, lines).collect())
    assert got == [2, 3, 5]


def test_snapshot_diff_of_consecutive_runs(spark):
    a, b = ROOT + "M/2024.01.01/05/GM-1", ROOT + "M/2024.01.02/05/GM-2"
    lines = _lines(spark, [(a, "1, old"), (a, "2, same"), (a, "3, gone"),
                           (b, "1, new"), (b, "2, same"), (b, "4, added"), (b, "continued text")])
    got = sorted((r.counter, r.key, r.change) for r in snapshot_diff(lines, "GM").collect())
    assert got == [(2, 1, "update"), (2, 3, "delete"), (2, 4, "insert")]
