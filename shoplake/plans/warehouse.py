"""A sales warehouse in star form: every bill ever backed up, once, in its latest version.

Backups are full dumps, so a bill stands in many of them and may change or
vanish.  The latest backup that holds a bill tells its lines; bills that were
deleted later stay, marked as such.  Facts are bill lines; shops, customers,
products and days are dimensions with one row for each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.keys import global_key
from shoplake.functions.values import day, money, norm_lower, qty
from shoplake.operators.snapshots import DATE, TENANT
from shoplake.sources import files

#: The key of each dimension, in the facts and in the dimension.
DIMENSIONS = {"shops": "source_system", "customers": "global_customer_id", "products": "global_product_id", "days": "bill_date"}


def latest_bills(bills: DataFrame) -> DataFrame:
    """One row per bill: its latest backup date there, and customer, date and status as of then.

    If a backup has several rows of a bill, each value is the smallest text that isn't null.
    """
    newest = bills.groupBy(TENANT).agg(F.max(DATE).alias("newest"))
    versions = bills.where(F.col("bill_id").isNotNull()).groupBy(TENANT, "bill_id", DATE).agg(
        *[F.min(c).alias(c) for c in ("customer_id", "bill_date", "status")])
    latest = versions.groupBy(TENANT, "bill_id").agg(F.max(F.struct(DATE, "customer_id", "bill_date", "status")).alias("v"))
    return latest.join(newest, TENANT).select(TENANT, "bill_id", "v.*", (F.col("v")[DATE] < F.col("newest")).alias("deleted"))


def sales_facts(bills: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct lines of every bill's latest version."""
    lines = items.join(latest_bills(bills), [TENANT, DATE, "bill_id"]).distinct()
    return lines.select(
        F.col(TENANT).alias("source_system"), DATE, global_key(TENANT, "bill_id").alias("global_bill_id"), "line_no",
        global_key(TENANT, "product_id").alias("global_product_id"), global_key(TENANT, "customer_id").alias("global_customer_id"),
        day("bill_date").alias("bill_date"), norm_lower("status").alias("status"), qty("quantity").alias("quantity"),
        money("amount").alias("amount"), "deleted")


def latest_attributes(rows: DataFrame, id_col: str, key: str) -> DataFrame:
    """One row per ``key`` with the attributes of the latest backup that holds the id; rows without an id are left out."""
    named = [c for c in rows.columns if c not in (TENANT, DATE, "retailer_id", id_col)]
    return rows.where(F.col(id_col).isNotNull()).groupBy(global_key(TENANT, id_col).alias(key)).agg(
        F.max(F.struct(DATE, *[F.col(c) for c in named])).alias("a")).select(key, *[F.col("a")[c].alias(c) for c in named])


def dimensions(facts: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """One row for each key that ``facts`` use; attributes of walk-in sales and unknown ids are null."""
    def keys(name: str, *also) -> DataFrame:
        key = DIMENSIONS[name]
        return facts.where(F.col(key).isNotNull()).groupBy(key).agg(*also or [F.first("source_system").alias("source_system")])

    d = F.col("bill_date")
    return {
        "shops": keys("shops", F.max(DATE).alias("last_sale_backup"), F.countDistinct("global_bill_id").alias("n_bills")),
        "customers": keys("customers").join(latest_attributes(customers, "customer_id", "global_customer_id"), "global_customer_id", "left"),
        "products": keys("products").join(latest_attributes(products, "product_id", "global_product_id"), "global_product_id", "left"),
        "days": facts.where(d.isNotNull()).select("bill_date").distinct().select(
            "bill_date", F.year(d).alias("year"), F.month(d).alias("month"), F.weekday(d).alias("weekday")),
    }


def unmatched_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Keys of ``facts`` that don't find exactly one row in ``dimension``, with how many they find."""
    found = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    used = facts.where(F.col(key).isNotNull()).select(key).distinct()
    return used.join(found, key, "left").select(key, F.coalesce("n", F.lit(0)).alias("n")).where("n <> 1")


def write_warehouse(spark: SparkSession, bills: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
                    root: str) -> dict[str, DataFrame]:
    """Write ``sales`` and its dimensions under ``root`` and read them back.

    Raises an error if a key of the written facts doesn't find exactly one row in its written dimension.
    """
    def written(name: str, df: DataFrame) -> DataFrame:
        path = files.join(root, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    facts = written("sales", sales_facts(bills, items))
    tables = {name: written(name, df) for name, df in dimensions(facts, customers, products).items()}
    for name, key in DIMENSIONS.items():
        if wrong := unmatched_keys(facts, tables[name], key).take(5):
            raise ValueError(f"keys without exactly one row in {name}: {wrong}")
    return {"sales": facts} | tables
