"""Ready-made reports over a folder of lake tables.

Each function takes a Spark session and a folder holding the lake's tables as
``<name>.parquet`` (``silver_bills``, ``silver_customers``, ...,
``bronze_files``, ``backup_archives``) and returns the report as a DataFrame.
The heavy lifting lives in :mod:`shoplake.operators`; these wrappers only
load the inputs and pick the output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import baskets, credit, customers, insights, linking, quality, restatements, sales
from shoplake.sources.lake import read_table

SILVER_TABLES = ("silver_bills", "silver_bill_items", "silver_customers", "silver_products",
                 "silver_udhari_records", "silver_stock")


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def daily_tenant_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_tenant_sales(_t(spark, folder, "silver_bills"))


def monthly_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_revenue_rollup(_t(spark, folder, "silver_bills"))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.revenue_restatements(_t(spark, folder, "silver_bills"))


def product_margins(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_margins(_t(spark, folder, "silver_bill_items"), _t(spark, folder, "silver_bills"),
                                 _t(spark, folder, "silver_stock"))


def payment_mode_mix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.payment_mode_mix(_t(spark, folder, "silver_bills"))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_lifetime_value(_t(spark, folder, "silver_bills"))


def customer_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_purchase_gaps(_t(spark, folder, "silver_bills"))


def bill_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sales.bill_total_quantiles(_t(spark, folder, "silver_bills"))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_distinct_customers(_t(spark, folder, "silver_bills"))


def product_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_sales_ranking(_t(spark, folder, "silver_bill_items"))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_top_products(_t(spark, folder, "silver_bill_items"))


def bill_item_details(spark: SparkSession, folder: str) -> DataFrame:
    return sales.bill_item_details(_t(spark, folder, "silver_bill_items"), _t(spark, folder, "silver_bills"),
                                   _t(spark, folder, "silver_products"))


def category_monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_monthly_demand(_t(spark, folder, "silver_bill_items"), _t(spark, folder, "silver_bills"),
                                         _t(spark, folder, "silver_products"))


def village_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.village_category_sales(_t(spark, folder, "silver_bill_items"), _t(spark, folder, "silver_bills"),
                                        _t(spark, folder, "silver_customers"), _t(spark, folder, "silver_products"))


def market_basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.market_basket_pairs(_t(spark, folder, "silver_bill_items"))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_product_sets(_t(spark, folder, "silver_bill_items"))


def udhari_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    return credit.udhari_outstanding(_t(spark, folder, "silver_udhari_records")).drop("entry_date")


def udhari_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    return credit.udhari_running_balance(_t(spark, folder, "silver_udhari_records"))


def udhari_aging(spark: SparkSession, folder: str) -> DataFrame:
    return credit.udhari_aging(_t(spark, folder, "silver_udhari_records"))


def credit_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return credit.credit_limit_breaches(_t(spark, folder, "silver_udhari_records"),
                                        _t(spark, folder, "silver_customers"))


def credit_bills_without_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return credit.credit_bills_without_ledger(_t(spark, folder, "silver_bills"),
                                              _t(spark, folder, "silver_udhari_records"))


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.current_customers(_t(spark, folder, "silver_customers"))


def customers_as_of(spark: SparkSession, folder: str, as_of: str = "2025-06-30") -> DataFrame:
    return customers.customers_as_of(_t(spark, folder, "silver_customers"), as_of)


def customer_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_snapshot_changes(_t(spark, folder, "silver_customers"))


def customer_mobile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_mobile_duplicates(_t(spark, folder, "silver_customers"))


def cross_tenant_customer_linking(spark: SparkSession, folder: str) -> DataFrame:
    return linking.cross_tenant_customer_linking(_t(spark, folder, "silver_customers"))


def cross_tenant_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cross_tenant_product_catalog(_t(spark, folder, "silver_products"))


def money_parse_quality(spark: SparkSession, folder: str) -> DataFrame:
    names = list(quality.MONEY_COLUMNS)
    return quality.money_parse_quality({n: _t(spark, folder, n) for n in names})


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows_report({n: _t(spark, folder, n) for n in SILVER_TABLES})


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    names = ("bills", "customers", "products", "bill_items")
    return quality.duplicate_key_report({n: _t(spark, folder, f"silver_{n}") for n in names})


def orphan_bill_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_bill_items(_t(spark, folder, "silver_bill_items"), _t(spark, folder, "silver_bills"))


def orphan_bills(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_bills(_t(spark, folder, "silver_bills"), _t(spark, folder, "silver_customers"))


def bill_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bill_total_reconciliation(_t(spark, folder, "silver_bills"), _t(spark, folder, "silver_bill_items"))


def backdated_bills(spark: SparkSession, folder: str) -> DataFrame:
    return quality.backdated_bills(_t(spark, folder, "silver_bills"))


def backup_freshness(spark: SparkSession, folder: str, as_of: str = "2025-12-31") -> DataFrame:
    frames = [_t(spark, folder, n) for n in ("silver_bills", "silver_customers", "silver_products")]
    return quality.backup_freshness(frames, as_of)


def tenant_snapshot_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.tenant_snapshot_summary(_t(spark, folder, "silver_bills"), _t(spark, folder, "silver_bill_items"),
                                           _t(spark, folder, "silver_customers"), _t(spark, folder, "silver_products"))


def tenant_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.tenant_key_collisions(_t(spark, folder, "silver_customers"), _t(spark, folder, "silver_bills"),
                                         _t(spark, folder, "silver_bill_items"), _t(spark, folder, "silver_products"))


def bill_deletions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bill_deletions(_t(spark, folder, "silver_bills"))


def bill_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bill_lifecycle(_t(spark, folder, "silver_bills"))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_price_history(_t(spark, folder, "silver_products"))


def bills_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bills_with_customers(_t(spark, folder, "silver_bills"), _t(spark, folder, "silver_customers"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return insights.customer_segments(_t(spark, folder, "silver_bills"), _t(spark, folder, "silver_udhari_records"))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return insights.product_demand_forecast(_t(spark, folder, "silver_bill_items"), _t(spark, folder, "silver_bills"))


def repayment_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    return insights.repayment_risk_scores(_t(spark, folder, "silver_udhari_records"),
                                          _t(spark, folder, "silver_customers"), _t(spark, folder, "silver_bills"))


def sales_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    return insights.sales_anomaly_flags(_t(spark, folder, "silver_bills"))
