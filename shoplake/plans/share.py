"""Share the gold tables with outside researchers, without personal data.

Shops, customers, bills and products get pseudonyms: keyed digests, which are
the same in all tables and deliveries, so the tables still join, but can't be
turned back or recomputed without the secret.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.keys import KEY_COLUMNS
from shoplake.plans.gold import gold_rows
from shoplake.sources import files
from shoplake.sources.lake import by_partition

#: Columns that name a person or may do so, and columns that name the shop.
PERSONAL = {"customers": ("name", "mobile"), "bills": ("note",)}
SHOP = ("source_system", "mobile_number", "retailer_id")


def pseudonym(value: Column, secret: str) -> Column:
    return F.sha2(F.concat(F.lit(f"{secret}|"), value).cast("binary"), 256)


def shared_rows(gold: DataFrame, secret: str, personal: tuple[str, ...] = ()) -> DataFrame:
    """Gold rows with ``shop`` and ``<thing>_key`` instead of numbers and ids; a missing id has no key."""
    ids = [k for k in KEY_COLUMNS if k in gold.columns]
    gone = {*SHOP, *personal, *ids, *[f"global_{k}" for k in ids], "entry_date"}
    keys = {f"{k.removesuffix('_id')}_key": F.when(F.col(k).isNotNull(), pseudonym(F.col(f"global_{k}"), secret)) for k in ids}
    return gold.select(pseudonym(F.col("source_system"), secret).alias("shop"), "entry_date",
                       *[key.alias(name) for name, key in keys.items()], *[F.col(f"`{c}`") for c in gold.columns if c not in gone])


def share_gold(spark: SparkSession, silver: Mapping[str, DataFrame], secret: str, root: str) -> dict[str, DataFrame]:
    """Write the shared form of every gold table under ``root``, by shop and date, and read them back."""
    shared = {}
    for table, rows in silver.items():
        out = shared_rows(gold_rows(rows), secret, PERSONAL.get(table, ()))
        path = files.join(root, table)
        by_partition(out, "shop", "entry_date").write.mode("overwrite").partitionBy("shop", "entry_date").parquet(path)
        shared[table] = spark.read.schema(out.schema).parquet(path).select(*out.columns)
    return shared
