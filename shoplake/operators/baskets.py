"""Products bought together, from bill lines.

A basket is the set of products on one bill.  Pairs and larger sets grow from
joins of bill lines and grouped counts; products and sets that are too rare in
their own shop are dropped before the next join, and nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.snapshots import TENANT, latest_snapshot
from shoplake.session import ensure_checkpoint_dir


def basket_lines(items: DataFrame) -> DataFrame:
    """(tenant, bill, product) of each shop's newest backup, once each; lines without a bill id form one basket."""
    it = latest_snapshot(items).where(F.col("product_id").isNotNull())
    bill = F.when(F.col("bill_id").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "bill_id"))
    return it.select(F.col(TENANT).alias("tenant"), bill.alias("bill"), F.col("product_id").alias("product")).distinct()


def market_basket_pairs(items: DataFrame, min_bills: int = 3) -> DataFrame:
    """Product pairs bought together on at least ``min_bills`` bills of a shop."""
    lines = basket_lines(items)
    often = lines.groupBy("tenant", "product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_bills)
    lines = lines.join(often.drop("n"), ["tenant", "product"], "left_semi")
    first, second = (lines.withColumnRenamed("product", c) for c in ("product_a", "product_b"))
    pairs = first.join(second, ["tenant", "bill"]).where("product_a < product_b")
    return pairs.groupBy("tenant", "product_a", "product_b").agg(F.count(F.lit(1)).alias("n_bills")).where(
        F.col("n_bills") >= min_bills)


def frequent_product_sets(items: DataFrame, min_share: float = 0.02, min_floor: int = 3) -> DataFrame:
    """Every product set bought together in at least max(min_floor, ceil(min_share x baskets)) baskets of a shop.

    Sets grow by one product at a time, in text order, inside the baskets that hold them; each size keeps only the
    sets that reach their own shop's threshold.  Every set carries the later products of its basket, so growing it needs
    no join, and the joins that drop rare sets are shuffled: the tables compress so well that their size on disk says
    little about what a broadcast would send through the driver.
    """
    ensure_checkpoint_dir(items.sparkSession)
    lines = basket_lines(items).checkpoint()
    floors = lines.groupBy("tenant").agg(F.count_distinct("bill").alias("n")).select(
        "tenant", F.greatest(F.lit(min_floor), F.ceil(F.lit(min_share) * F.col("n"))).alias("min_support"))

    def enough(held: DataFrame, *item: str) -> DataFrame:
        counts = held.groupBy("tenant", *item).agg(F.count(F.lit(1)).alias("support"))
        return counts.join(floors, "tenant").where("support >= min_support").drop("min_support").checkpoint()

    def grown(held: DataFrame) -> DataFrame:
        longer = held.select("tenant", "items", "later", F.posexplode("later").alias("i", "product"))
        return longer.select("tenant", F.concat("items", F.array("product")).alias("items"),
                             F.slice("later", F.col("i") + 2, F.size("later")).alias("later"))

    often = enough(lines, "product")
    found = [often.select("tenant", F.array("product").alias("items"), "support")]
    baskets = lines.join(often.hint("merge"), ["tenant", "product"], "left_semi").groupBy("tenant", "bill").agg(
        F.sort_array(F.collect_list("product")).alias("later"))
    held = grown(baskets.select("tenant", F.array().cast("array<string>").alias("items"), "later"))
    while not often.isEmpty():
        held = grown(held).checkpoint()
        often = enough(held, "items")
        found.append(often)
        held = held.join(often.hint("merge"), ["tenant", "items"], "left_semi")
    sets = reduce(DataFrame.unionByName, found[1:] or found)
    return sets.select("tenant", "items", F.size("items").cast("int").alias("size"), "support")
