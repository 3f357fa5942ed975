"""Histories of full backups, on rows made up here."""

import datetime as dt
from collections import Counter

import pytest

from shoplake.plans import history
from shoplake.plans.history import backups_in, restored, snapshot_history, write_histories

D = [dt.date(2025, 1, d) for d in range(1, 6)]


@pytest.fixture()
def silver(spark):
    rows = [("a", None, D[0]), ("a", None, D[1]), ("a", None, D[3]), ("b", "1", D[0]), ("b", "1", D[1]), ("b", "1", D[1]), ("b", "1", D[2]),
            ("b", "1", D[3]), (None, None, D[2]), ("a", "", D[4])]
    return spark.createDataFrame([(*r, s, s) for r in rows for s in ("5", "05")] + [("a", None, D[4], "6", "6")],
                                 "`row id` string, copies string, entry_date date, mobile_number string, retailer_id string")


def test_a_row_is_kept_once_for_each_series_of_backups(spark, silver):
    got = Counter(tuple(r)[1:] for r in snapshot_history(silver).where("tenant = '05'").collect())
    assert got == Counter([("a", None, D[0], D[1], 1), ("a", None, D[3], D[3], 1), ("b", "1", D[0], D[0], 1), ("b", "1", D[1], D[1], 2),
                           ("b", "1", D[2], D[3], 1), (None, None, D[2], D[2], 1), ("a", "", D[4], D[4], 1)])


@pytest.mark.parametrize("at_once", [1, 2, 10_000])
def test_every_backup_is_restored_with_its_repeats(spark, silver, scratch, monkeypatch, at_once):
    monkeypatch.setattr(history, "COPIES_AT_ONCE", at_once)
    many = silver.union(silver.where("mobile_number = '6'").selectExpr("*", "explode(sequence(1, 4)) AS n").drop("n"))
    stored = write_histories(spark, {"rows": many, "none": silver.limit(0)}, f"{scratch}/history")
    assert stored["none"].count() == 0
    backups = many.selectExpr("mobile_number AS tenant", "entry_date").distinct()
    back = restored(stored["rows"], backups).select("tenant", "row id", "source_copies", "entry_date")
    assert Counter(map(tuple, back.collect())) == Counter(
        map(tuple, many.select("mobile_number", "row id", "copies", "entry_date").collect()))


def test_a_history_that_lost_a_row_is_refused(spark, silver, scratch, monkeypatch):
    monkeypatch.setattr(history, "backups_in", lambda *tables: backups_in(*tables).where("`row id` = 'a'"))
    with pytest.raises(RuntimeError, match="differs"):
        write_histories(spark, {"rows": silver}, f"{scratch}/history")


def test_rows_of_all_backups_are_shuffled_once(spark, silver, scratch):
    def shuffled(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "row id" in line]

    stored = snapshot_history(silver)
    assert len(shuffled(stored)) == 1
    stored.write.parquet(f"{scratch}/history")
    stored = spark.read.parquet(f"{scratch}/history")
    found = history.differing_backups(stored, silver)
    assert shuffled(found) == [] and found.isEmpty()
    changed = silver.selectExpr("IF(copies IS NULL AND entry_date = DATE'2025-01-01', NULL, `row id`) AS `row id`",
                                "IF(copies IS NULL AND entry_date = DATE'2025-01-01', `row id`, copies) AS copies",
                                "entry_date", "mobile_number", "retailer_id")
    assert {(r.tenant, r.entry_date) for r in history.differing_backups(stored, changed).collect()} == {("5", D[0]), ("05", D[0])}
