"""Product names that differ only in case, white space or Unicode compatibility form share one catalog row."""

import datetime as dt
from decimal import Decimal

from shoplake.operators.quality import cross_tenant_product_catalog


def test_name_variants_merge(spark):
    # Made-up product rows of three shops.
    rows = [
        ("1", "Urea 45kg", "₹266.50", "5550000001"),
        ("2", "UREA  45KG ", "270", "5550000002"),
        ("9", "ＵＲＥＡ 45ｋｇ", None, "5550000003"),
        ("3", "Straße Mix", "10", "5550000001"),
        ("4", "STRASSE MIX", "12.5", "5550000002"),
        ("5", "  ", "1", "5550000002"),
        ("6", None, "1", "5550000002"),
    ]
    df = spark.createDataFrame([(*r, dt.date(2025, 1, 1)) for r in rows],
                               "product_id string, name string, price string, mobile_number string, entry_date date")
    got = {r.norm_name: (r.n_tenants, r.n_products, r.min_price, r.max_price)
           for r in cross_tenant_product_catalog(df).collect()}
    assert got == {"urea45kg": (3, 3, Decimal("266.50"), Decimal("270.00")),
                   "strassemix": (2, 2, Decimal("10.00"), Decimal("12.50"))}
