"""Udhari (shop credit) ledger reports.

``silver_udhari_records`` is the shop's credit book: a ``credit`` (also
``naave``) row records an amount owed on a bill, a ``payment`` (also
``jama``) row money received against it.  Other entry types are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shoplake.functions.values import MONEY_TYPE, credit_sign, day, money, norm_lower
from shoplake.operators.sales import is_sale
from shoplake.operators.snapshots import DATE, TENANT, latest_dates, latest_distinct, same_snapshots


def _zero():
    return F.lit(0).cast(MONEY_TYPE)


def ledger_entries(udhari: DataFrame) -> DataFrame:
    """Distinct credit and payment rows of each shop's newest backup with a sign and a parsed amount."""
    return (
        latest_distinct(udhari)
        .withColumn("sign", credit_sign("entry_type"))
        .where(F.col("sign").isNotNull())
        .withColumn("amt", F.coalesce(money("amount"), _zero()))
    )


def _bill_balances(entries: DataFrame, by: list[str]) -> DataFrame:
    """Credits, payments and last payment day per ``by`` + bill_id (bill_id may be null)."""
    return entries.groupBy(*by, "bill_id").agg(
        F.sum(F.when(F.col("sign") == 1, F.col("amt")).otherwise(_zero())).alias("credits"),
        F.sum(F.when(F.col("sign") == -1, F.col("amt")).otherwise(_zero())).alias("payments"),
        F.max(F.when(F.col("sign") == -1, day("record_date"))).alias("last_payment"),
        F.min(F.when(F.col("sign") == 1, day("due_date"))).alias("due"),
    )


def udhari_outstanding(udhari: DataFrame) -> DataFrame:
    """What each customer owes the shop, with open bills and the last payment day."""
    e = ledger_entries(udhari).where(F.col("customer_id").isNotNull())
    per_bill = _bill_balances(e, [TENANT, DATE, "customer_id"])
    open_bill = F.col("bill_id").isNotNull() & ((F.col("credits") - F.col("payments")) > 0)
    g = per_bill.groupBy(TENANT, DATE, "customer_id").agg(
        F.sum("credits").cast(MONEY_TYPE).alias("credit_total"),
        F.sum("payments").cast(MONEY_TYPE).alias("paid_total"),
        F.count(F.when(open_bill, F.lit(1))).alias("n_open_bills"),
        F.max("last_payment").alias("last_payment"),
    )
    return g.select(
        F.col(TENANT).alias("tenant"), F.col(DATE).alias("entry_date"), "customer_id", "credit_total", "paid_total",
        (F.col("credit_total") - F.col("paid_total")).cast(MONEY_TYPE).alias("outstanding"),
        "n_open_bills", "last_payment",
    )


def udhari_running_balance(udhari: DataFrame) -> DataFrame:
    """Each customer's ledger in book order with the balance after every entry."""
    e = (
        ledger_entries(udhari)
        .withColumn("record_day", day("record_date"))
        .where(F.col("customer_id").isNotNull() & F.col("record_id").isNotNull() & F.col("record_day").isNotNull())
        .withColumn("signed_amount", (F.col("sign") * F.col("amt")).cast(MONEY_TYPE))
    )
    # Book order; the trailing columns only make ties between distinct rows deterministic.
    tie = [c for c in e.columns if c not in (TENANT, DATE, "customer_id", "record_id", "record_day", "signed_amount",
                                            "sign", "amt")]
    w = Window.partitionBy(TENANT, "customer_id").orderBy(
        "record_day", F.col("record_id").try_cast("decimal(38,6)").asc_nulls_last(), "record_id", "signed_amount",
        *[F.col(f"`{c}`").asc_nulls_first() for c in tie]
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return e.select(
        F.col(TENANT).alias("tenant"), "customer_id",
        F.row_number().over(w).cast("int").alias("seq"), "record_id",
        F.col("record_day").alias("record_date"), "signed_amount",
        F.sum("signed_amount").over(running).cast(MONEY_TYPE).alias("balance"),
    )


def udhari_aging(udhari: DataFrame) -> DataFrame:
    """Open credit per shop in past-due buckets (current, 1-30, 31-60, 61-90, 90+ days)."""
    e = ledger_entries(udhari).where(F.col("bill_id").isNotNull())
    b = _bill_balances(e, [TENANT, DATE]).withColumn("open", (F.col("credits") - F.col("payments")).cast(MONEY_TYPE))
    b = b.where(F.col("open") > 0).withColumn("overdue", F.date_diff(F.col(DATE), F.col("due")))
    bucket = (
        F.when(F.col("overdue").isNull() | (F.col("overdue") <= 0), "current")
        .when(F.col("overdue") <= 30, "1-30")
        .when(F.col("overdue") <= 60, "31-60")
        .when(F.col("overdue") <= 90, "61-90")
        .otherwise("90+")
    )
    return b.groupBy(F.col(TENANT).alias("tenant"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_bills"), F.sum("open").cast(MONEY_TYPE).alias("open_amount")
    )


def credit_limit_breaches(udhari: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose outstanding credit exceeds their recorded credit limit."""
    o = udhari_outstanding(udhari)
    lim = (
        same_snapshots(customers, latest_dates(udhari)).where(F.col("customer_id").isNotNull())
        .groupBy(F.col(TENANT).alias("tenant"), F.col(DATE).alias("entry_date"), "customer_id")
        .agg(F.max(money("credit_limit")).alias("credit_limit"))
    )
    j = o.join(lim, ["tenant", "entry_date", "customer_id"]).where(
        F.col("credit_limit").isNotNull() & (F.col("outstanding") > F.col("credit_limit"))
    )
    return j.select("tenant", "customer_id", "outstanding", "credit_limit",
                    (F.col("outstanding") - F.col("credit_limit")).cast(MONEY_TYPE).alias("excess"))


def credit_bills_without_ledger(bills: DataFrame, udhari: DataFrame) -> DataFrame:
    """Credit sales with money unpaid but no credit entry in the same backup's ledger."""
    b = (
        latest_distinct(bills)
        .where(is_sale() & (norm_lower("payment_mode") == "udhari") & F.col("bill_id").isNotNull())
        .withColumn("unpaid", (money("total") - money("paid_amount")).cast(MONEY_TYPE))
        .where(F.col("unpaid") > 0)
    )
    credits = same_snapshots(udhari, latest_dates(bills)).where(credit_sign("entry_type") == 1).select(
        TENANT, DATE, "bill_id")
    j = b.join(credits, [TENANT, DATE, "bill_id"], "left_anti")
    return j.select(F.col(TENANT).alias("tenant"), F.col(DATE).alias("entry_date"), "bill_id", "customer_id",
                    "unpaid")
