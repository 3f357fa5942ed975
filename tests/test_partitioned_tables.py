import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplake.sources.lake import replace_partitions, replace_table, write_new


def test_a_partitioned_table_is_replaced_with_all_its_partitions_and_columns(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS replace_test")
    schema = "source_system string, entry_date date, `unit price` string, seen timestamp, tags array<string>"
    day, time = dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 3, 4, 5, 678)
    first = [("0123", day, "1", time, ["a", None]), ("0123", day, "1", time, ["a", None]), ("a/b=c %", day, None, None, None),
             (None, day, "3", time, []), ("555", None, "4", time, ["x"])]
    path, table = scratch + "/bills", "replace_test.bills"
    for rows in (spark.createDataFrame(first, schema), spark.createDataFrame(first[:1], schema).drop("tags")):
        replace_table(rows.repartition(3, "source_system"), table, path, "source_system", "entry_date")
        written = spark.table(table).select(*rows.columns)
        assert written.schema == rows.schema
        assert sorted(map(str, written.collect())) == sorted(map(str, rows.collect()))
    # Only the table is left, and no checksum file that a file made by Hadoop has beside it.
    assert [p.name for p in Path(scratch).iterdir()] == ["bills"]
    assert [p.name for p in Path(path).rglob("*part-*")] == [p.name for p in Path(path).rglob("part-*.parquet")]


def test_a_new_partitioned_table_appears_as_a_whole_or_not_at_all(spark, scratch):
    rows = spark.range(100).selectExpr("string(id % 7) AS mobile_number", "DATE'2025-01-01' AS entry_date", "id AS bill_id")
    broken = rows.withColumn("bill_id", F.expr("if(bill_id = 99, raise_error('unreadable'), bill_id)"))
    with pytest.raises(Exception, match="unreadable"):
        write_new(broken, scratch + "/bills", "mobile_number", "entry_date")
    assert not list(Path(scratch).iterdir())
    write_new(rows, scratch + "/bills", "mobile_number", "entry_date")
    assert spark.read.parquet(scratch + "/bills").agg(F.sum("bill_id")).first()[0] == 4950


def test_partitions_are_replaced_without_touching_others(spark, scratch):
    schema, path = "mobile_number string, entry_date date, bill_id string", scratch + "/bills"
    days = [dt.date(2025, 1, d) for d in (1, 2, 3, 4)]
    write_new(spark.createDataFrame([("0123", days[0], "a"), ("0123", days[1], "b"), (None, days[0], "c")], schema).coalesce(1),
              path, "mobile_number", "entry_date")
    # One more partition, of several files with checksums beside them.
    spark.createDataFrame([("7", days[2], "d"), ("7", days[2], "e")], schema).repartition(2, "bill_id").write.mode("append").partitionBy(
        "mobile_number", "entry_date").parquet(path)
    kept = next(Path(path, "mobile_number=0123", "entry_date=2025-01-01").iterdir())
    before = kept.stat().st_ino
    new = [("0123", days[1], "B"), ("0123", days[1], "B"), (None, days[0], "C"), ("", days[0], "C2"), ("7", days[2], "D"), ("8", days[3], "F")]
    replace_partitions(spark.createDataFrame(new, schema), path, "mobile_number", "entry_date")
    found = spark.read.schema(schema).parquet(path).select("mobile_number", "entry_date", "bill_id").collect()
    expected = [("0123", days[0], "a"), *[(m or None, *rest) for m, *rest in new]]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert kept.stat().st_ino == before
    # A replaced partition's file is moved into place by a task, so it has no checksum file as one made by Hadoop has.
    assert len(list(Path(path, "mobile_number=0123", "entry_date=2025-01-02").iterdir())) == 1
    assert [p.name for p in Path(scratch).iterdir()] == ["bills"]


def test_replacing_a_table_tells_the_rows_of_each_partition(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS replace_test")
    rows = spark.createDataFrame([("0123", dt.date(2025, 1, 2), 1), ("0123", dt.date(2025, 1, 2), 2), (None, dt.date(2025, 1, 2), 3), ("", dt.date(2025, 1, 2), 4)],
                                 "source_system string, entry_date date, bill_id int")
    counts = replace_table(rows.repartition(1), "replace_test.counted", scratch + "/bills", "source_system", "entry_date")
    # The written table isn't searched for them.
    assert "replace_test" not in counts._jdf.queryExecution().toString()
    written = spark.table("replace_test.counted").groupBy("source_system", "entry_date").agg(F.count(F.lit(1)).alias("n_rows"))
    assert sorted(map(str, counts.collect())) == sorted(map(str, written.collect())) and written.count() == 2
