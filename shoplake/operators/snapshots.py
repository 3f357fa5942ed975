"""Snapshot selection shared by the silver analytics.

A snapshot is one shop's backup on one date, i.e. one (mobile_number,
entry_date) partition of a silver table.  Most reports look only at each
shop's newest snapshot; history reports walk consecutive snapshots.

Scale notes: "latest per tenant" is computed as a grouped max (map-side
partial aggregation, one tiny row per tenant) joined back with a left-semi
join.  The join is left to the planner: AQE sees the real size of the
aggregated side at runtime and broadcasts it when it is under
``spark.sql.autoBroadcastJoinThreshold``, otherwise it stays a shuffle join and
AQE splits a hot tenant's partition.  No window is partitioned by tenant
alone, so one large shop never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

TENANT = "mobile_number"
DATE = "entry_date"


def latest_dates(df: DataFrame) -> DataFrame:
    """(mobile_number, entry_date) of every tenant's newest snapshot.

    The range bound is always true; it marks this side as a filter so that,
    on a lake partitioned by tenant and date, Spark's dynamic partition
    pruning cuts the joined scan down to the newest snapshots at runtime
    instead of reading every snapshot's files.
    """
    newest = df.groupBy(TENANT).agg(F.max(DATE).alias(DATE))
    return newest.where(F.col(DATE) <= F.lit("9999-12-31").cast("date"))


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Only the rows of each tenant's newest snapshot."""
    return df.join(latest_dates(df), [TENANT, DATE], "left_semi")


def latest_distinct(df: DataFrame) -> DataFrame:
    """Rows of each tenant's newest snapshot with exact repeats counted once."""
    return latest_snapshot(df).distinct()


def same_snapshots(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of ``df`` whose (mobile_number, entry_date) is among ``dates``.

    Used to read a side table only at the snapshots a report looks at, before
    any distinct or grouping; on a lake partitioned by tenant and date the
    semi-join on partition columns lets dynamic partition pruning skip the
    other snapshots at the scan.
    """
    return df.join(dates.select(TENANT, DATE), [TENANT, DATE], "left_semi")


def snapshot_dates(df: DataFrame) -> DataFrame:
    """Distinct (mobile_number, entry_date) pairs."""
    return df.select(TENANT, DATE).distinct()


def with_previous_date(dates: DataFrame) -> DataFrame:
    """Add ``previous_date``: the tenant's snapshot before each date.

    The input holds one row per snapshot (a few per tenant), so this window is
    over dates, never over business rows.
    """
    w = Window.partitionBy(TENANT).orderBy(DATE)
    return dates.withColumn("previous_date", F.lag(DATE).over(w))


def with_next_date(dates: DataFrame) -> DataFrame:
    w = Window.partitionBy(TENANT).orderBy(DATE)
    return dates.withColumn("next_date", F.lead(DATE).over(w))


CUSTOMER_ATTRS = ("name", "mobile", "village", "credit_limit")


def customer_versions(customers: DataFrame) -> DataFrame:
    """One row per (tenant, snapshot, customer_id).

    Rows repeating a customer id inside one snapshot (sync conflicts) reduce
    to the greatest (created_at, name, mobile, village, credit_limit); struct
    ordering puts nulls lowest, which is the rule wanted.  Rows without an id
    are ignored.
    """
    order = ["created_at", *CUSTOMER_ATTRS]
    cols = [c for c in order if c in customers.columns]
    best = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy(TENANT, DATE, "customer_id")
        .agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_v"))
    )
    return best.select(TENANT, DATE, "customer_id", *[F.col("_v")[c].alias(c) for c in cols])
