"""Data-quality and monitoring reports over silver.

These reports explain surprises downstream: repeated rows, conflicting ids,
orphans, totals that do not add up, late entries, schema and tenant-number
pitfalls, and how usable the free-text amounts are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.keys import global_key, quoted
from shoplake.functions.text import product_name_key
from shoplake.functions.values import MONEY_TYPE, day, is_clean_money, money, norm_lower
from shoplake.operators.snapshots import (
    DATE, TENANT, latest_dates, latest_distinct, same_snapshots, snapshot_dates, with_next_date, with_previous_date,
)

# Money columns of each silver table.
MONEY_COLUMNS = {
    "silver_bills": ["total", "paid_amount", "discount"],
    "silver_bill_items": ["rate", "amount"],
    "silver_products": ["price", "mrp"],
    "silver_udhari_records": ["amount"],
    "silver_stock": ["purchase_rate"],
}


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def money_parse_quality(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = MONEY_COLUMNS) -> DataFrame:
    """Per money column: null, already clean, fixable by normalising, or unusable values."""
    frames = []
    for name, cols in columns.items():
        df = tables[name]
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), quoted(c).cast("string").alias("v")) for c in cols
        ])).alias("x")).select(F.lit(name).alias("table_name"), "x.column_name", "x.v")
        frames.append(long)
    u = _union_all(frames)
    parsed = money("v").isNotNull()
    return u.groupBy("table_name", "column_name").agg(
        F.count(F.when(F.col("v").isNull(), 1)).alias("n_null"),
        F.count(F.when(is_clean_money("v"), 1)).alias("n_clean"),
        F.count(F.when(F.col("v").isNotNull() & ~is_clean_money("v") & parsed, 1)).alias("n_fixable"),
        F.count(F.when(F.col("v").isNotNull() & ~parsed, 1)).alias("n_bad"),
    )


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Snapshots whose rows contain exact repeats, per table."""
    frames = []
    for name, df in tables.items():
        per_row = df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        g = per_row.groupBy(TENANT, DATE).agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        frames.append(g.select(F.lit(name.removeprefix("silver_")).alias("table_name"), F.col(TENANT).alias("tenant"),
                               F.col(DATE).alias("entry_date"), "n_rows", "n_distinct"))
    u = _union_all(frames)
    return u.where(F.col("n_rows") > F.col("n_distinct")).withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))


# How each table's row id is formed.
ID_EXPRESSIONS = {
    "bills": lambda: F.col("bill_id"),
    "customers": lambda: F.col("customer_id"),
    "products": lambda: F.col("product_id"),
    "bill_items": lambda: F.concat(F.col("bill_id"), F.lit("#"), F.col("line_no")),
}


def duplicate_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Ids with two or more distinct rows inside one snapshot.

    Rows whose id stands alone, nearly all of them, are left out before repeats are dropped: a task that looked for
    repeats while reading would hold nearly all rows of its part of a file, which is many times larger in memory.
    Rows are compared by a SHA-256 digest, so a task sorts that instead of whole rows.
    """
    frames, same_id = [], Window.partitionBy(TENANT, DATE, "_id")
    for name, df in tables.items():
        row = F.unhex(F.sha2(F.to_json(F.struct(*[quoted(c).cast("string").alias(c) for c in df.columns])), 256))
        d = df.select(TENANT, DATE, ID_EXPRESSIONS[name]().alias("_id"), row.alias("_row")).where(F.col("_id").isNotNull()).withColumn(
            "_rows", F.count(F.lit(1)).over(same_id)).where("_rows > 1").distinct()
        g = d.groupBy(TENANT, DATE, "_id").agg(F.count(F.lit(1)).alias("n_distinct_rows"))
        frames.append(g.where(F.col("n_distinct_rows") >= 2).select(
            F.lit(name).alias("table_name"), F.col(TENANT).alias("tenant"), F.col(DATE).alias("entry_date"),
            F.col("_id").alias("id"), "n_distinct_rows"))
    return _union_all(frames)


def orphan_bill_items(items: DataFrame, bills: DataFrame) -> DataFrame:
    """Bill item groups whose bill is missing from the same snapshot."""
    g = items.where(F.col("bill_id").isNotNull()).groupBy(TENANT, DATE, "bill_id").agg(
        F.count(F.lit(1)).alias("n_items"))
    j = g.join(bills.select(TENANT, DATE, "bill_id"), [TENANT, DATE, "bill_id"], "left_anti")
    return j.select(F.col(TENANT).alias("tenant"), F.col(DATE).alias("entry_date"), "bill_id", "n_items")


def orphan_bills(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Bills whose customer is missing from the same snapshot's customer dump."""
    b = bills.where(F.col("customer_id").isNotNull()).select(TENANT, DATE, "bill_id", "customer_id").distinct()
    j = b.join(customers.select(TENANT, DATE, "customer_id"), [TENANT, DATE, "customer_id"], "left_anti")
    return j.select(F.col(TENANT).alias("tenant"), F.col(DATE).alias("entry_date"), "bill_id", "customer_id",
                    global_key(TENANT, "customer_id").alias("global_customer_id"))


def bill_total_reconciliation(bills: DataFrame, items: DataFrame) -> DataFrame:
    """Bills whose total differs from the sum of their item amounts less discount."""
    b = latest_distinct(bills).where(F.col("bill_id").isNotNull())
    single = b.groupBy(TENANT, DATE, "bill_id").agg(F.count(F.lit(1)).alias("_n"), F.first("total").alias("_t"),
                                                    F.first("discount").alias("_d")).where(F.col("_n") == 1)
    it = same_snapshots(items, latest_dates(bills)).distinct().where(F.col("bill_id").isNotNull()).groupBy(TENANT, DATE, "bill_id").agg(
        F.sum(money("amount")).alias("items_sum"),
        F.count(F.when(money("amount").isNull(), 1)).alias("_bad"),
    )
    j = single.join(it, [TENANT, DATE, "bill_id"]).where(F.col("_bad") == 0)
    j = j.select(
        F.col(TENANT).alias("tenant"), F.col(DATE).alias("entry_date"), "bill_id",
        money("_t").alias("total"), F.col("items_sum").cast(MONEY_TYPE).alias("items_sum"),
        F.coalesce(money("_d"), F.lit(0).cast(MONEY_TYPE)).alias("discount"),
    ).where(F.col("total").isNotNull())
    j = j.withColumn("difference", (F.col("total") - (F.col("items_sum") - F.col("discount"))).cast(MONEY_TYPE))
    return j.where(F.col("difference") != 0)


def backdated_bills(bills: DataFrame) -> DataFrame:
    """Bills first exported after a backup already covering their bill date."""
    per_snap = bills.where(F.col("bill_id").isNotNull()).groupBy(TENANT, "bill_id", DATE).agg(
        F.min(day("bill_date")).alias("d"))
    first = per_snap.groupBy(TENANT, "bill_id").agg(F.min(F.struct(DATE, "d")).alias("f")).select(
        TENANT, "bill_id", F.col("f")[DATE].alias(DATE), F.col("f")["d"].alias("bill_date"))
    prev = with_previous_date(snapshot_dates(bills))
    j = first.join(prev, [TENANT, DATE]).where(
        F.col("previous_date").isNotNull() & F.col("bill_date").isNotNull()
        & (F.col("bill_date") <= F.col("previous_date")))
    return j.select(F.col(TENANT).alias("tenant"), "bill_id", "bill_date",
                    F.col("previous_date").alias("previous_snapshot"), F.col(DATE).alias("first_seen"),
                    F.date_diff(DATE, "bill_date").cast("int").alias("days_late"))


def backup_freshness(frames: Sequence[DataFrame], as_of: dt.date | str) -> DataFrame:
    """Snapshot count, longest gap and staleness of every shop's backups."""
    dates = _union_all([snapshot_dates(f) for f in frames]).distinct()
    d = with_previous_date(dates).withColumn("gap", F.date_diff(DATE, "previous_date"))
    g = d.groupBy(F.col(TENANT).alias("tenant")).agg(
        F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"),
        F.count(F.lit(1)).alias("n_snapshots"), F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_gap_days"))
    return g.withColumn("days_since_last", F.date_diff(F.lit(as_of).cast("date"), "last_date").cast("int"))


def tenant_snapshot_summary(bills: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Row counts of the four gold entities per tenant backup."""
    parts = {"n_bills": bills, "n_bill_items": items, "n_customers": customers, "n_products": products}
    names = [*parts, "n_null_customer_ids"]
    frames = []
    for col_name, df in parts.items():
        agg = [F.count(F.lit(1)).alias(col_name)]
        if col_name == "n_bills":
            agg.append(F.count(F.when(F.col("customer_id").isNull(), 1)).alias("n_null_customer_ids"))
        g = df.groupBy(TENANT, DATE).agg(*agg)
        frames.append(g.select(TENANT, DATE, *[
            (F.col(n) if n in g.columns else F.lit(0).cast("bigint")).alias(n) for n in names]))
    u = _union_all(frames)
    return u.groupBy(F.col(TENANT).alias("tenant"), F.col(DATE).alias("entry_date")).agg(
        *[F.sum(n).cast("bigint").alias(n) for n in names])


def tenant_key_collisions(customers: DataFrame, bills: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Tenant numbers equal after dropping leading zeros, and the ids they would share."""
    canon = F.regexp_replace(F.col(TENANT), "^0+", "")
    tenants = _union_all([f.select(TENANT) for f in (customers, bills, items, products)]).distinct()
    groups = tenants.groupBy(canon.alias("canonical")).agg(F.array_sort(F.collect_set(TENANT)).alias("tenants")).where(
        F.size("tenants") >= 2)

    def shared(df: DataFrame, key: str, out: str) -> DataFrame:
        d = df.where(F.col(key).isNotNull()).select(canon.alias("canonical"), TENANT, key).distinct()
        s = d.groupBy("canonical", key).agg(F.count(F.lit(1)).alias("_t")).where(F.col("_t") >= 2)
        return s.groupBy("canonical").agg(F.count(F.lit(1)).alias(out))

    out = groups.join(shared(customers, "customer_id", "n_customer_keys"), "canonical", "left").join(
        shared(bills, "bill_id", "n_bill_keys"), "canonical", "left")
    return out.select("canonical", "tenants", F.coalesce("n_customer_keys", F.lit(0)).alias("n_customer_keys"),
                      F.coalesce("n_bill_keys", F.lit(0)).alias("n_bill_keys"))


def typed_bills(bills: DataFrame) -> DataFrame:
    """Distinct bill rows cast to typed columns, with the first problem found (null when valid)."""
    d = bills.distinct()
    t = d.select(
        F.col(TENANT).alias("tenant"), F.col(DATE).alias("entry_date"), "bill_id",
        global_key(TENANT, "bill_id").alias("global_bill_id"),
        global_key(TENANT, "customer_id").alias("global_customer_id"),
        day("bill_date").alias("bill_date"), money("total").alias("total"),
        money("paid_amount").alias("paid_amount"), money("discount").alias("discount"),
        norm_lower("payment_mode").alias("payment_mode"), norm_lower("status").alias("status"),
    )
    problem = (
        F.when(F.col("bill_id").isNull(), "null_bill_id")
        .when(F.col("bill_date").isNull(), "bad_bill_date")
        .when(F.col("total").isNull(), "bad_total")
    )
    return t.withColumn("problem", problem)


def bill_deletions(bills: DataFrame) -> DataFrame:
    """Bills present in one backup and gone from the shop's next backup."""
    b = bills.where(F.col("bill_id").isNotNull()).groupBy(TENANT, DATE, "bill_id").agg(
        F.max(money("total")).alias("total"))
    nxt = with_next_date(snapshot_dates(bills)).where(F.col("next_date").isNotNull())
    cand = b.join(nxt, [TENANT, DATE])
    later = b.select(TENANT, F.col(DATE).alias("next_date"), "bill_id")
    gone = cand.join(later, [TENANT, "next_date", "bill_id"], "left_anti")
    return gone.select(F.col(TENANT).alias("tenant"), "bill_id", F.col(DATE).alias("last_seen"),
                       F.col("next_date").alias("deleted_by"), "total")


BILL_CONTENT = ["customer_id", "bill_date", "total", "paid_amount", "payment_mode", "status", "discount", "note"]


def bill_lifecycle(bills: DataFrame) -> DataFrame:
    """First and last appearance, snapshot count and content versions of every bill."""
    content = F.struct(*[(quoted(c) if c in bills.columns else F.lit(None).cast("string")).alias(c)
                         for c in BILL_CONTENT])
    b = bills.where(F.col("bill_id").isNotNull()).select(TENANT, DATE, "bill_id", content.alias("c"))
    per_version = b.groupBy(TENANT, "bill_id", "c").agg(F.min(DATE).alias("_f"), F.max(DATE).alias("_l"))
    per_snap = b.groupBy(TENANT, "bill_id").agg(F.countDistinct(DATE).alias("n_snapshots"),
                                                F.min(DATE).alias("first_seen"), F.max(DATE).alias("last_seen"))
    versions = per_version.groupBy(TENANT, "bill_id").agg(F.count(F.lit(1)).alias("n_versions"))
    j = per_snap.join(versions, [TENANT, "bill_id"])
    return j.select(F.col(TENANT).alias("tenant"), "bill_id", global_key(TENANT, "bill_id").alias("global_bill_id"),
                    "first_seen", "last_seen", "n_snapshots", "n_versions")


def product_price_history(products: DataFrame) -> DataFrame:
    """Selling-price changes of products between consecutive backups."""
    p = products.where(F.col("product_id").isNotNull()).groupBy(TENANT, DATE, "product_id").agg(
        F.max(money("price")).alias("price"))
    nxt = with_next_date(snapshot_dates(products)).where(F.col("next_date").isNotNull())
    old = p.join(nxt, [TENANT, DATE]).select(TENANT, "product_id", F.col(DATE).alias("previous_date"),
                                             F.col("next_date").alias(DATE), F.col("price").alias("old_price"))
    j = p.withColumnRenamed("price", "new_price").join(old, [TENANT, "product_id", DATE]).where(
        F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    pct = F.when(F.col("old_price") != 0, (F.col("new_price") - F.col("old_price")).cast("double")
                 / F.col("old_price").cast("double") * 100.0)
    return j.select(F.col(TENANT).alias("tenant"), "product_id", F.col(DATE).alias("entry_date"), "previous_date",
                    "old_price", "new_price", pct.alias("pct_change"))


def bills_with_customers(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Every distinct bill row with its customer of the same shop and backup date (left join)."""
    b = bills.distinct()
    c = customers.distinct().where(F.col("customer_id").isNotNull()).select(
        TENANT, DATE, "customer_id", F.col("name").alias("customer_name"), "village", F.lit(True).alias("matched"))
    j = b.join(c, [TENANT, DATE, "customer_id"], "left")
    return j.select(
        F.col(TENANT).alias("tenant"), F.col(DATE).alias("entry_date"), "bill_id",
        global_key(TENANT, "bill_id").alias("global_bill_id"),
        global_key(TENANT, "customer_id").alias("global_customer_id"), "total", "customer_name", "village",
        F.coalesce("matched", F.lit(False)).alias("matched"),
    )


def cross_tenant_product_catalog(products: DataFrame) -> DataFrame:
    """One catalog row per normalised product name across all shops."""
    p = latest_distinct(products).withColumn("norm_name", product_name_key(F.col("name"))).where(
        F.col("norm_name").isNotNull() & (F.col("norm_name") != ""))
    return p.groupBy("norm_name").agg(
        F.countDistinct(TENANT).alias("n_tenants"),
        F.countDistinct(TENANT, "product_id").alias("n_products"),
        F.min(money("price")).alias("min_price"),
        F.max(money("price")).alias("max_price"),
    )
