"""The sales warehouse, revenue restatements, pseudonymous tables and other CSV dialects, on rows made up here."""

import datetime as dt
import hashlib
from decimal import Decimal
from pathlib import Path

import pytest

from shoplake.operators.restatements import revenue_restatements
from shoplake.operators.sales import product_margins
from shoplake.plans import share, warehouse
from test_csv_and_silver import key

D1, D2, D3 = (dt.date(2025, m, 10) for m in (1, 2, 3))
LINEAGE = "retailer_id string, entry_date date, mobile_number string"


def table(spark, columns, rows):
    """Rows end with tenant and date."""
    return spark.createDataFrame([(*r[:-2], r[-2], r[-1], r[-2]) for r in rows], ", ".join(f"{c} string" for c in columns.split()) + ", " + LINEAGE)


@pytest.fixture(scope="module")
def bills(spark):
    return table(spark, "bill_id customer_id bill_date total status note", [
        ("1", "c1", "2024-12-01", "100", "paid", "n", "9", D1), ("2", None, "01/12/2024", "50.5", "Paid ", None, "9", D1),
        ("1", "c1", "2024-12-01", "120", "paid", "n", "9", D2), ("3", "c9", "2024-12-31 10:00:00", "₹7", None, None, "9", D2),
        ("4", "c1", "2025-01-05", "1", "paid", None, "9", D2), ("3", "c9", "2024-12-31", "7", "CANCELLED", None, "9", D3),
        ("1", "c1", "2024-12-01", "120", "paid", "n", "9", D3), (None, "c1", "2024-12-01", "8", "paid", None, "9", D3),
        ("1", "c1", "2024-12-01", "5", "paid", None, "09", D1)])


def test_restatements_say_why_revenue_changed(spark, bills):
    got = [tuple(r) for r in revenue_restatements(bills).orderBy("entry_date", "month").collect()]
    d = Decimal
    assert got == [("9", D2, D1, "2024-12", d("150.50"), d(7), d("50.50"), d(20), d(127)),
                   ("9", D3, D2, "2024-12", d(127), d(0), d(7), d(0), d(120)), ("9", D3, D2, "2025-01", d(1), d(0), d(1), d(0), d(0))]


def test_warehouse_has_each_bill_once_and_a_row_for_every_key(spark, bills, scratch):
    items = table(spark, "bill_id product_id line_no quantity amount", [
        ("1", "p1", "1", "1", "100", "9", D1), ("1", "p1", "1", "2", "120", "9", D3), ("1", "p1", "1", "2", "120", "9", D3),
        ("2", None, "1", "x", "50.5", "9", D1), ("3", "p2", "1", "1", "7", "9", D3), ("8", "p1", "1", "1", "1", "9", D3), ("1", "p1", "1", "1", "5", "09", D1)])
    customers = table(spark, "customer_id name", [("c1", "Old", "9", D1), ("c1", "New", "9", D2), (None, "Nobody", "9", D2)])
    products = table(spark, "product_id name", [("p1", "Urea", "9", D1)])
    tables = warehouse.write_warehouse(spark, bills, items, customers, products, scratch)
    facts = {(r.global_bill_id, r.entry_date, r.global_product_id, r.global_customer_id, r.bill_date, r.status, r.quantity, r.amount, r.deleted)
             for r in tables["sales"].collect()}
    december = dt.date(2024, 12, 1)
    assert tables["sales"].count() == 4 and facts == {
        ("9_1", D3, "9_p1", "9_c1", december, "paid", 2.0, Decimal(120), False), ("9_2", D1, "9", "9", december, "paid", None, Decimal("50.5"), True),
        ("9_3", D3, "9_p2", "9_c9", dt.date(2024, 12, 31), "cancelled", 1.0, Decimal(7), False),
        ("09_1", D1, "09_p1", "09_c1", december, "paid", 1.0, Decimal(5), False)}
    assert {r.global_customer_id: r.name for r in tables["customers"].collect()} == {"9_c1": "New", "9": None, "9_c9": None, "09_c1": None}
    twice = tables["days"].union(tables["days"])
    assert warehouse.unmatched_keys(tables["sales"], twice, "bill_date").count() == 2
    assert warehouse.unmatched_keys(tables["sales"], tables["days"].limit(0), "bill_date").count() == 2


def test_shared_tables_join_and_name_nobody(spark, bills, scratch):
    customers = table(spark, "customer_id name mobile village", [("c1", "Asha Made Up", "5550001111", "V", "9", D1), (None, "X Made Up", None, "V", "9", D1)])
    shared = share.share_gold(spark, {"bills": bills, "customers": customers}, "s", f"{scratch}/share")
    assert shared["customers"].columns == ["shop", "entry_date", "customer_key", "village"]
    assert shared["bills"].count() == bills.count() and shared["bills"].where("customer_key IS NULL").count() == 1
    joined = shared["bills"].join(shared["customers"], ["customer_key", "entry_date"])
    assert {r.bill_key for r in joined.collect()} == {hashlib.sha256(b"s|9_1").hexdigest()}
    for f in Path(f"{scratch}/share").rglob("*.parquet"):
        assert "mobile" not in str(f) and not any(x in f.read_bytes() for x in (b"Made Up", b"5550001111"))
