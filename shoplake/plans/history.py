"""Full backups stored without their repetition.

Every backup repeats nearly all rows of the one before.  A history table keeps
each row of a shop once for every *stretch*: a longest series of successive
backups that hold it equally often.  ``first_date`` and ``last_date`` bound the
stretch, and ``copies`` says how often each of its backups has the row, so any
backup can be restored exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.keys import quoted, set_aside_clashes
from shoplake.operators.snapshots import DATE, TENANT, snapshot_dates
from shoplake.sources import files

HISTORY_COLUMNS = ("tenant", "first_date", "last_date", "copies")
#: Copies of a row that are made from one array; a row repeated more often takes several.
COPIES_AT_ONCE = 10_000


def snapshot_rows(silver: DataFrame) -> DataFrame:
    """``tenant``, ``entry_date``, the distinct rows of that backup, and their ``copies``; lineage columns are left out.

    All backups of the same row come to one task, so whoever compares them needs no other shuffle.
    """
    rows = without_lineage(silver)
    return rows.repartition(*[quoted(c) for c in rows.columns if c != DATE]).groupBy(*[quoted(c) for c in rows.columns]).agg(
        F.count(F.lit(1)).alias("copies"))


def without_lineage(silver: DataFrame) -> DataFrame:
    """Silver rows under the column names of a history."""
    return set_aside_clashes(silver.drop("retailer_id"), HISTORY_COLUMNS).withColumnRenamed(TENANT, "tenant")


def snapshot_history(silver: DataFrame) -> DataFrame:
    """One row per shop, distinct row and stretch.

    Backups are numbered, and so are those that hold a row equally often: the difference stays the same within a
    stretch.  Rows are compared by their whole text, so a shop's history is spread over all tasks.
    """
    numbered = snapshot_dates(silver).select(
        F.col(TENANT).alias("tenant"), DATE, F.row_number().over(Window.partitionBy(TENANT).orderBy(DATE)).alias("_backup"))
    rows = snapshot_rows(silver)
    content = [quoted(c) for c in rows.columns if c not in (*HISTORY_COLUMNS, DATE)]
    same = ["tenant", *content, "copies"]
    stretch = F.col("_backup") - F.row_number().over(Window.partitionBy(*same).orderBy("_backup"))
    # One short row for each backup, while a shuffled join would move all rows of all backups.
    return rows.join(F.broadcast(numbered), ["tenant", DATE]).withColumn("_stretch", stretch).groupBy(*same, "_stretch").agg(
        F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date")).select(
            "tenant", *content, "first_date", "last_date", "copies")


def backups_in(history: DataFrame, backups: DataFrame) -> DataFrame:
    """The rows of ``backups`` (``tenant``, ``entry_date``) as :func:`snapshot_rows` gives them, taken from a history table."""
    held = F.col(DATE).between(F.col("first_date"), F.col("last_date"))
    return history.join(backups, "tenant").where(held).drop("first_date", "last_date")


def restored(history: DataFrame, backups: DataFrame) -> DataFrame:
    """The rows of ``backups``, repeats included."""
    full = F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1, F.lit(COPIES_AT_ONCE).cast("bigint"))
    some = F.sequence(F.lit(1).cast("bigint"), F.least(F.lit(COPIES_AT_ONCE), F.col("copies") - F.col("_done")))
    return backups_in(history, backups).withColumn("_done", F.explode(full)).withColumn("_copy", F.explode(some)).drop(
        "_done", "_copy", "copies")


def differing_rows(history: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows that silver and the backups restored from ``history`` hold unequally often, with the surplus in ``history``."""
    backups = snapshot_dates(silver).withColumnRenamed(TENANT, "tenant")
    kept = snapshot_rows(silver).withColumn("copies", -F.col("copies"))
    both = backups_in(history, backups).unionByName(kept)
    row = [quoted(c) for c in both.columns if c != "copies"]
    return both.groupBy(*row).agg(F.sum("copies").alias("surplus")).where("surplus <> 0")


def differing_backups(history: DataFrame, silver: DataFrame) -> DataFrame:
    """Backups that don't have the same rows in silver and when restored from ``history``.

    Each backup's rows are counted and two hashes of them are summed on either side, so that no row is shuffled.
    """
    rows = without_lineage(silver).withColumn("copies", F.lit(-1).cast("bigint"))
    backups = snapshot_dates(silver).withColumnRenamed(TENANT, "tenant")
    # Hashes pass over nulls, so these are told apart by a flag.
    content = [x for c in rows.columns if c not in ("tenant", DATE, "copies") for x in (quoted(c), quoted(c).isNull())]

    def sums(df: DataFrame) -> DataFrame:
        hashes = [F.sum(F.xxhash64(F.lit(salt), *content).cast("decimal(20,0)") * F.col("copies")) for salt in (1, 2)]
        return df.groupBy("tenant", DATE).agg(F.sum("copies").alias("n"), hashes[0].alias("a"), hashes[1].alias("b"))

    both = sums(backups_in(history, F.broadcast(backups))).unionByName(sums(rows))
    return both.groupBy("tenant", DATE).agg(*[F.sum(c).alias(c) for c in "nab"]).where("n <> 0 OR a <> 0 OR b <> 0")


def write_histories(spark: SparkSession, silver: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write the history of every silver table under ``root``, restore all backups from it, and compare them with silver.

    Raises an error if a single row differs, so that silver is never dropped in favour of a history that lost something.
    """
    def write(name: str) -> DataFrame:
        path = files.join(root, name)
        snapshot_history(silver[name]).write.parquet(path)
        history = spark.read.parquet(path)
        if not differing_backups(history, silver[name]).isEmpty():
            raise RuntimeError(f"the history of {name} differs from silver, as in {differing_rows(history, silver[name]).first()}")
        return history

    with ThreadPoolExecutor(max_workers=len(silver) or 1) as pool:
        return dict(zip(silver, pool.map(write, silver)))
