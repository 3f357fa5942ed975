"""Lineage and tenant-qualified keys.

Ids in the shop app are local to one shop: bill 7 of one shop has nothing to
do with bill 7 of another.  Gold rows therefore carry ``source_system`` (the
shop's mobile number, as text so leading zeros survive) and a
``global_<id>`` for each known id column, ``<source_system>_<id>``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Id columns that get a tenant-qualified key, in the order the keys are added.
KEY_COLUMNS = ("customer_id", "bill_id", "product_id")


def quoted(name: str) -> Column:
    """Reference a column whose name may hold spaces or dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def global_key(tenant, key) -> Column:
    """``tenant_key``; a null key gives the bare tenant (concat_ws skips nulls)."""
    t = F.col(tenant) if isinstance(tenant, str) else tenant
    k = quoted(key) if isinstance(key, str) else key
    return F.concat_ws("_", t, k)


def set_aside_clashes(df: DataFrame, added: Iterable[str]) -> DataFrame:
    """Rename source columns whose name (any case) equals a column we add to ``source_<name>``."""
    wanted = {a.lower() for a in added}
    for c in df.columns:
        if c.lower() in wanted:
            df = df.withColumnRenamed(c, f"source_{c}")
    return df


def add_source_system(df: DataFrame, tenant_col: str = "mobile_number") -> DataFrame:
    """Copy the tenant to ``source_system`` and keep the original column too."""
    df = set_aside_clashes(df, ["source_system"])
    return df.withColumn("source_system", F.col(tenant_col).cast("string"))


def add_global_keys(df: DataFrame, keys: Iterable[str] = KEY_COLUMNS) -> DataFrame:
    """Add ``global_<key>`` for each key column present, matched exactly and case-sensitively."""
    present = [k for k in keys if k in df.columns]
    clashes = [f"global_{k}" for k in present]
    df = set_aside_clashes(df, clashes)
    return df.withColumns({f"global_{k}": global_key("source_system", k) for k in present})
