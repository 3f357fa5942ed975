"""Customer lists and customer history across a shop's backups.

Every backup is a full dump of the shop's customers, so the history of a
customer is read off consecutive snapshots: present or absent, and whether
name, mobile, village or credit limit changed.  Per snapshot, repeated ids
reduce to one version (see :func:`customer_versions`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shoplake.functions.keys import global_key
from shoplake.functions.values import mobile_key
from shoplake.operators.snapshots import (
    CUSTOMER_ATTRS, DATE, TENANT, customer_versions, latest_dates, latest_distinct, latest_snapshot, snapshot_dates,
    with_next_date, with_previous_date,
)


def _attrs() -> Column:
    return F.struct(*[F.col(a) for a in CUSTOMER_ATTRS])


def current_customers(customers: DataFrame) -> DataFrame:
    """Each shop's customers as of its newest backup, with global keys."""
    return customer_versions(latest_snapshot(customers)).select(
        F.col(TENANT).alias("tenant"), "customer_id", global_key(TENANT, "customer_id").alias("global_customer_id"),
        *CUSTOMER_ATTRS, "created_at", F.col(DATE).alias("as_of"),
    )


def customers_as_of(customers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each shop's customer list from its newest backup taken on or before ``as_of``."""
    d = F.lit(as_of).cast("date")
    return customer_versions(latest_snapshot(customers.where(F.col(DATE) <= d))).select(
        F.col(TENANT).alias("tenant"), "customer_id", *CUSTOMER_ATTRS, F.col(DATE).alias("snapshot_date"))


def customer_snapshot_changes(customers: DataFrame) -> DataFrame:
    """Inserted, updated and deleted customers between consecutive backups of each shop."""
    v = customer_versions(customers).select(TENANT, DATE, "customer_id", _attrs().alias("a"))
    dates = with_next_date(with_previous_date(snapshot_dates(customers)))
    cur = v.join(dates.where(F.col("previous_date").isNotNull()).select(TENANT, DATE, "previous_date"), [TENANT, DATE])
    prev = v.join(dates.where(F.col("next_date").isNotNull()).select(TENANT, DATE, "next_date"), [TENANT, DATE]).select(
        TENANT, F.col("next_date").alias(DATE), F.col(DATE).alias("previous_date"), "customer_id",
        F.col("a").alias("pa"))
    j = cur.join(prev, [TENANT, DATE, "previous_date", "customer_id"], "full_outer")
    change = (
        F.when(F.col("pa").isNull(), "inserted")
        .when(F.col("a").isNull(), "deleted")
        .when(~F.col("a").eqNullSafe(F.col("pa")), "updated")
    )
    return j.select(F.col(TENANT).alias("tenant"), F.col(DATE).alias("entry_date"), "previous_date", "customer_id",
                    change.alias("change")).where(F.col("change").isNotNull())


def customer_history_scd2(customers: DataFrame) -> DataFrame:
    """Type-2 history: one row per customer version with valid_from / valid_to snapshot dates."""
    dates = snapshot_dates(customers).withColumn(
        "idx", F.row_number().over(Window.partitionBy(TENANT).orderBy(DATE)))
    v = customer_versions(customers).join(dates, [TENANT, DATE]).withColumn("a", _attrs())
    w = Window.partitionBy(TENANT, "customer_id").orderBy("idx")
    starts = (
        F.lag("idx").over(w).isNull()
        | (F.lag("idx").over(w) != F.col("idx") - 1)
        | ~F.lag("a").over(w).eqNullSafe(F.col("a"))
    )
    v = v.withColumn("start", starts.cast("int"))
    v = v.withColumn("version", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ver = v.groupBy(TENANT, "customer_id", "version").agg(
        F.min(DATE).alias("valid_from"), F.max("idx").alias("last_idx"), F.first("a").alias("a"))
    ends = dates.select(TENANT, (F.col("idx") - 1).alias("last_idx"), F.col(DATE).alias("valid_to"))
    out = ver.join(ends, [TENANT, "last_idx"], "left")
    return out.select(
        F.col(TENANT).alias("tenant"), "customer_id", "valid_from", "valid_to",
        *[F.col("a")[c].alias(c) for c in CUSTOMER_ATTRS], F.col("valid_to").isNull().alias("is_current"),
    )


UPSERT_COLUMNS = ["tenant", "customer_id", *CUSTOMER_ATTRS, "first_seen", "last_seen"]


def customer_snapshot_batch(customers: DataFrame) -> DataFrame:
    """Silver customer rows shaped as merge input: one version per (tenant, customer, snapshot)."""
    v = customer_versions(customers)
    return v.select(F.col(TENANT).alias("tenant"), "customer_id", *CUSTOMER_ATTRS,
                    F.col(DATE).alias("first_seen"), F.col(DATE).alias("last_seen"))


def upsert_customers(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge snapshots into the maintained customer table.

    New keys are inserted, existing keys take the attributes of the newest
    snapshot containing them, keys absent from a snapshot are kept.  Because
    the newest snapshot decides, merging many snapshots at once equals merging
    them one by one in date order, and merging a snapshot again is a no-op.
    """
    rows = batch if target is None else target.select(*UPSERT_COLUMNS).unionByName(batch.select(*UPSERT_COLUMNS))
    g = rows.groupBy("tenant", "customer_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max(F.struct(F.col("last_seen"), *[F.col(a) for a in CUSTOMER_ATTRS])).alias("w"),
    )
    return g.select("tenant", "customer_id", *[F.col("w")[a].alias(a) for a in CUSTOMER_ATTRS], "first_seen",
                    F.col("w")["last_seen"].alias("last_seen"))


def with_removed_flag(target: DataFrame, customers: DataFrame) -> DataFrame:
    """``removed``: the key's last snapshot is older than its shop's newest snapshot."""
    latest = latest_dates(customers).select(F.col(TENANT).alias("tenant"), F.col(DATE).alias("tenant_latest"))
    return target.join(latest, "tenant", "left").withColumn(
        "removed", F.col("last_seen") < F.col("tenant_latest")).drop("tenant_latest")


def customer_mobile_duplicates(customers: DataFrame) -> DataFrame:
    """Customers of one shop sharing a mobile number."""
    c = (
        latest_distinct(customers)
        .withColumn("mobile_key", mobile_key("mobile"))
        .where(F.col("mobile_key").isNotNull() & F.col("customer_id").isNotNull())
    )
    g = c.groupBy(F.col(TENANT).alias("tenant"), "mobile_key").agg(
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
    return g.withColumn("n_customers", F.size("customer_ids").cast("bigint")).where(F.col("n_customers") >= 2)
