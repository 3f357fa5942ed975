"""How the revenue of closed months changes from one backup to the next, and why.

A month's revenue isn't final when it ends: bills are entered late, deleted or
edited.  Two backups that follow each other are compared bill by bill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.values import MONEY_TYPE, day, money
from shoplake.operators.sales import is_sale
from shoplake.operators.snapshots import DATE, TENANT


def bill_revenue(bills: DataFrame) -> DataFrame:
    """Each backup's bills with their ``month`` and ``amount``; cancelled bills and those without either are left out."""
    counted = bills.where(F.col("bill_id").isNotNull() & is_sale()).groupBy(TENANT, DATE, "bill_id").agg(
        F.max(money("total")).alias("amount"), F.date_format(F.min(day("bill_date")), "yyyy-MM").alias("month"))
    return counted.where(F.col("amount").isNotNull() & F.col("month").isNotNull())


def revenue_restatements(bills: DataFrame) -> DataFrame:
    """One row per shop, backup and closed month whose bills changed since the backup before.

    A month is closed if it ended before the month of the earlier backup.  ``revenue_after`` is ``revenue_before`` plus
    ``added``, less ``removed``, plus ``changed``.
    """
    follows = F.lag(DATE).over(Window.partitionBy(TENANT).orderBy(DATE))
    steps = bills.select(TENANT, DATE).distinct().withColumn("previous_date", follows).where("previous_date IS NOT NULL")
    revenue = bill_revenue(bills)
    none = F.lit(None).cast(MONEY_TYPE)
    after = revenue.join(steps, [TENANT, DATE]).select(
        TENANT, DATE, "previous_date", "month", "bill_id", none.alias("before"), F.col("amount").alias("after"))
    before = revenue.withColumnRenamed(DATE, "previous_date").join(steps, [TENANT, "previous_date"]).select(
        TENANT, DATE, "previous_date", "month", "bill_id", F.col("amount").alias("before"), none.alias("after"))
    closed = F.col("month") < F.date_format("previous_date", "yyyy-MM")
    pairs = after.unionByName(before).where(closed).groupBy(TENANT, DATE, "previous_date", "month", "bill_id").agg(
        F.max("before").alias("b"), F.max("after").alias("a"))

    def total(value, where=None):
        return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0)).cast(MONEY_TYPE)

    b, a = F.col("b"), F.col("a")
    return pairs.groupBy(F.col(TENANT).alias("tenant"), DATE, "previous_date", "month").agg(
        total(b).alias("revenue_before"), total(a, b.isNull()).alias("added"), total(b, a.isNull()).alias("removed"),
        total(a - b).alias("changed"), total(a).alias("revenue_after"),
    ).where("added <> 0 OR removed <> 0 OR changed <> 0")
