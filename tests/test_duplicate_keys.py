"""Ids with several distinct rows in one backup, on rows made up here."""

import datetime as dt

from shoplake.operators.quality import duplicate_key_report


def test_rows_of_an_id_are_told_apart_without_sorting_whole_rows(spark):
    day = dt.date(2025, 1, 1)
    rows = [("1", None, "x"), ("1", "x", None), ("1", "x", None), ("2", "a", "b"), ("2", "a", "b"), ("3", "", None), ("3", None, None),
            (None, "a", "b"), (None, "c", "d"), ("4", "a", "b")]
    bills = spark.createDataFrame([(*r, "9", day) for r in rows], "bill_id string, total string, note string, mobile_number string, entry_date date")
    report = duplicate_key_report({"bills": bills})
    assert {(r.id, r.n_distinct_rows) for r in report.collect()} == {("1", 2), ("3", 2)}
    window = report._jdf.queryExecution().optimizedPlan().toString().split("Window")[1].splitlines()[1]
    assert "_row" in window and "note#" not in window.split("sha2")[0]
