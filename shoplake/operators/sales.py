"""Sales reports over silver bills and bill items.

All reports that describe "the shop today" use each shop's newest backup
(see :mod:`shoplake.operators.snapshots`), count exact repeated rows once and
treat a bill as a sale unless its status reads ``cancelled``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shoplake.functions.keys import global_key
from shoplake.functions.values import MONEY_TYPE, day, money, norm_lower, qty, strip_ws
from shoplake.operators.snapshots import DATE, TENANT, latest_dates, latest_distinct, same_snapshots


def is_sale(status="status") -> Column:
    """True unless the trimmed, lower-cased status is ``cancelled``; a null status is a sale."""
    return F.coalesce(norm_lower(status) != F.lit("cancelled"), F.lit(True))


def _sum_money(c: Column) -> Column:
    return F.sum(c).cast(MONEY_TYPE)


def latest_sales(bills: DataFrame) -> DataFrame:
    """Distinct, non-cancelled bill rows of each shop's newest backup."""
    return latest_distinct(bills).where(is_sale())


def daily_tenant_sales(bills: DataFrame) -> DataFrame:
    """Bills, revenue billed and money collected per shop and bill day."""
    s = latest_sales(bills).withColumn("bill_day", day("bill_date")).where(F.col("bill_day").isNotNull())
    return s.groupBy(F.col(TENANT).alias("tenant"), "bill_day").agg(
        F.countDistinct("bill_id").alias("n_bills"),
        F.coalesce(_sum_money(money("total")), F.lit(0).cast(MONEY_TYPE)).alias("revenue"),
        F.coalesce(_sum_money(money("paid_amount")), F.lit(0).cast(MONEY_TYPE)).alias("collected"),
    )


def monthly_revenue_rollup(bills: DataFrame) -> DataFrame:
    """Revenue per shop and month with shop subtotals and a grand total (ROLLUP)."""
    s = (
        latest_sales(bills)
        .withColumn("bill_day", day("bill_date"))
        .where(F.col("bill_day").isNotNull())
        .select(F.col(TENANT).alias("tenant"), F.date_format("bill_day", "yyyy-MM").alias("month"),
                money("total").alias("amount"), "bill_id")
    )
    return s.rollup("tenant", "month").agg(
        _sum_money(F.col("amount")).alias("revenue"),
        F.countDistinct("tenant", "bill_id").alias("n_bills"),
    )


def payment_mode_mix(bills: DataFrame) -> DataFrame:
    """Each shop-month's revenue split by payment mode, with each mode's share."""
    s = (
        latest_sales(bills)
        .withColumn("bill_day", day("bill_date"))
        .withColumn("amount", money("total"))
        .where(F.col("bill_day").isNotNull() & F.col("amount").isNotNull())
        .select(F.col(TENANT).alias("tenant"), F.date_format("bill_day", "yyyy-MM").alias("month"),
                norm_lower("payment_mode").alias("payment_mode"), "amount")
    )
    g = s.groupBy("tenant", "month", "payment_mode").agg(
        F.count(F.lit(1)).alias("n_bills"), _sum_money(F.col("amount")).alias("revenue")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("tenant", "month"))
    return g.withColumn(
        "share", F.when(month_total != 0, F.col("revenue").cast("double") / month_total.cast("double"))
    )


def customer_lifetime_value(bills: DataFrame) -> DataFrame:
    """Bills, spend, average bill and first/last purchase of each known customer."""
    s = latest_sales(bills).where(F.col("customer_id").isNotNull())
    g = s.groupBy(F.col(TENANT).alias("tenant"), "customer_id").agg(
        F.countDistinct("bill_id").alias("n_bills"),
        _sum_money(money("total")).alias("total_spend"),
        F.min(day("bill_date")).alias("first_bill"),
        F.max(day("bill_date")).alias("last_bill"),
    )
    return g.select(
        "tenant", "customer_id", global_key("tenant", "customer_id").alias("global_customer_id"),
        "n_bills", "total_spend",
        F.try_divide(F.col("total_spend").cast("double"), F.col("n_bills").cast("double")).alias("avg_bill"),
        "first_bill", "last_bill",
    )


def customer_purchase_gaps(bills: DataFrame) -> DataFrame:
    """Days since the customer's previous purchase, for every purchase."""
    s = (
        latest_sales(bills)
        .withColumn("d", day("bill_date"))
        .where(F.col("customer_id").isNotNull() & F.col("bill_id").isNotNull() & F.col("d").isNotNull())
        .groupBy(F.col(TENANT).alias("tenant"), "customer_id", "bill_id")
        .agg(F.min("d").alias("bill_date"))
    )
    w = Window.partitionBy("tenant", "customer_id").orderBy("bill_date", "bill_id")
    return s.select(
        "tenant", "customer_id", "bill_id", "bill_date",
        F.row_number().over(w).cast("int").alias("purchase_no"),
        F.date_diff("bill_date", F.lag("bill_date").over(w)).cast("int").alias("days_since_previous"),
    )


def bill_total_quantiles(bills: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile bill total per shop (rank error at most n/accuracy)."""
    s = latest_sales(bills).withColumn("v", money("total").cast("double")).where(F.col("v").isNotNull())
    g = s.groupBy(F.col(TENANT).alias("tenant")).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select("tenant", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_distinct_customers(bills: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct buying customers per shop and overall, from mergeable HLL sketches.

    Each shop's sketch is built with partial aggregation; the overall figure is
    the union of the shop sketches, so the data is read once.  A customer is a
    (shop, customer_id) pair, so equal ids of different shops stay apart.
    """
    s = bills.where(F.col("customer_id").isNotNull()).select(
        F.col(TENANT).alias("tenant"), F.concat_ws("\u001f", TENANT, "customer_id").alias("who"))
    per_tenant = s.groupBy("tenant").agg(F.hll_sketch_agg("who", lg_config_k).alias("sk"))
    overall = per_tenant.agg(F.hll_union_agg("sk").alias("sk")).select(F.lit(None).cast("string").alias("tenant"), "sk")
    est = per_tenant.unionByName(overall).select(
        "tenant", F.hll_sketch_estimate("sk").cast("bigint").alias("approx_customers"))
    # Shops whose bills name no customer still get a row, with 0.
    shops = bills.select(F.col(TENANT).alias("tenant")).distinct()
    zero = shops.join(per_tenant.select("tenant"), "tenant", "left_anti").select(
        "tenant", F.lit(0).cast("bigint").alias("approx_customers"))
    return est.unionByName(zero)


def product_sales_ranking(items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products of each shop by sales amount in its newest backup."""
    s = latest_distinct(items).where(F.col("product_id").isNotNull())
    g = s.groupBy(F.col(TENANT).alias("tenant"), "product_id").agg(
        _sum_money(money("amount")).alias("amount"),
        F.sum(qty("quantity")).alias("units"),
        F.min("product_name").alias("product_name"),
    )
    w = Window.partitionBy("tenant").orderBy(F.col("amount").desc_nulls_last(), F.col("product_id"))
    r = g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return r.select("tenant", "rank", "product_id", "product_name", "units", "amount")


def approx_top_products(items: DataFrame, share: float = 0.05) -> DataFrame:
    """Products on at least ``share`` of a shop's bill lines in its newest backup.

    Counts are exact: a grouped count with map-side combine is a single pass
    whose memory per task is bounded (the hash aggregate spills), and exact
    counts meet any under-count tolerance.
    """
    s = latest_distinct(items).where(F.col("product_id").isNotNull())
    per = s.groupBy(F.col(TENANT).alias("tenant"), "product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    n = s.groupBy(F.col(TENANT).alias("tenant")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per.join(n, "tenant")
        .where(F.col("approx_lines") >= F.lit(share) * F.col("n"))
        .select("tenant", "product_id", "approx_lines")
    )


def _latest_bill_fields(bills: DataFrame, fields: list[str]) -> DataFrame:
    """One row per (tenant, date, bill_id) with the smallest text of each wanted field."""
    return bills.where(F.col("bill_id").isNotNull()).groupBy(TENANT, DATE, "bill_id").agg(
        *[F.min(f).alias(f"bill_{f}") for f in fields]
    )


def _product_category(products: DataFrame) -> DataFrame:
    return products.where(F.col("product_id").isNotNull()).groupBy(TENANT, DATE, "product_id").agg(
        F.min("category").alias("product_category")
    )


def bill_item_details(items: DataFrame, bills: DataFrame, products: DataFrame) -> DataFrame:
    """Each line of a shop's newest backup with its bill date, payment mode and category."""
    it = latest_distinct(items)
    at = latest_dates(items)
    b = same_snapshots(bills, at).distinct().select(TENANT, DATE, "bill_id", F.col("bill_date").alias("b_bill_date"),
                                F.col("payment_mode").alias("b_payment_mode"))
    p = same_snapshots(products, at).distinct().select(TENANT, DATE, "product_id", F.col("category").alias("p_category"))
    j = it.join(b, [TENANT, DATE, "bill_id"], "left").join(p, [TENANT, DATE, "product_id"], "left")
    return j.select(
        F.col(TENANT).alias("tenant"), F.col(DATE).alias("entry_date"), "bill_id", "line_no", "product_id",
        "product_name", F.col("p_category").alias("category"), qty("quantity").alias("quantity"),
        money("rate").alias("rate"), money("amount").alias("amount"), day("b_bill_date").alias("bill_date"),
        norm_lower("b_payment_mode").alias("payment_mode"),
    )


def sold_lines(items: DataFrame, bills: DataFrame) -> DataFrame:
    """``items`` with the day ``d`` of their bill; those without a bill, a sale or a day are left out."""
    b = _latest_bill_fields(bills, ["bill_date", "status"])
    return (
        items.join(b, [TENANT, DATE, "bill_id"])
        .where(is_sale("bill_status"))
        .withColumn("d", day("bill_bill_date"))
        .where(F.col("d").isNotNull())
    )


def category_monthly_demand(items: DataFrame, bills: DataFrame, products: DataFrame) -> DataFrame:
    """Units and value sold per product category and month over all shops' newest backups."""
    at = latest_dates(items)
    p = _product_category(same_snapshots(products, at))
    j = sold_lines(latest_distinct(items), same_snapshots(bills, at)).join(p, [TENANT, DATE, "product_id"], "left")
    return j.groupBy(norm_lower("product_category").alias("category"),
                     F.date_format("d", "yyyy-MM").alias("month")).agg(
        F.sum(qty("quantity")).alias("units"),
        _sum_money(money("amount")).alias("amount"),
        F.countDistinct(TENANT).alias("n_tenants"),
    )


def village_category_sales(items: DataFrame, bills: DataFrame, customers: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Sales amount and lines per shop, customer village and product category."""
    it = latest_distinct(items)
    at = latest_dates(items)
    b = _latest_bill_fields(same_snapshots(bills, at), ["customer_id", "status"])
    c = same_snapshots(customers, at).where(F.col("customer_id").isNotNull()).groupBy(TENANT, DATE, "customer_id").agg(
        F.min("village").alias("c_village"))
    p = _product_category(same_snapshots(products, at))
    j = (
        it.join(b, [TENANT, DATE, "bill_id"], "left")
        .where(is_sale("bill_status"))
        .join(c.withColumnRenamed("customer_id", "bill_customer_id"), [TENANT, DATE, "bill_customer_id"], "left")
        .join(p, [TENANT, DATE, "product_id"], "left")
    )
    return j.groupBy(F.col(TENANT).alias("tenant"), strip_ws("c_village").alias("village"),
                     norm_lower("product_category").alias("category")).agg(
        _sum_money(money("amount")).alias("amount"), F.count(F.lit(1)).alias("n_lines"))


def product_margins(items: DataFrame, bills: DataFrame, stock: DataFrame) -> DataFrame:
    """What each shop earns on each product per month: sales less the purchase cost of the goods sold.

    A product costs the mean purchase rate of its batches in the same backup.  Without one, cost and margin are null.
    """
    at = latest_dates(items)
    lines = (
        sold_lines(latest_distinct(items), same_snapshots(bills, at))
        .withColumns({"units": qty("quantity"), "sales": money("amount")})
        .where("product_id IS NOT NULL AND units IS NOT NULL AND sales IS NOT NULL")
    )
    sold = lines.groupBy(TENANT, DATE, "product_id", F.date_format("d", "yyyy-MM").alias("month")).agg(
        _sum_money(F.col("sales")).alias("revenue"), F.sum("units").alias("units"))
    unit_cost = same_snapshots(stock, at).distinct().groupBy(TENANT, DATE, "product_id").agg(
        F.avg(money("purchase_rate").cast("double")).alias("unit_cost"))
    cost = F.col("units") * F.col("unit_cost")
    return sold.join(unit_cost, [TENANT, DATE, "product_id"], "left").select(
        F.col(TENANT).alias("tenant"), "product_id", "month", "revenue", cost.alias("cost"),
        (F.col("revenue").cast("double") - cost).alias("margin"))
