"""Input that shops really send: long notes, empty runs, headers in another case, odd numbers.  All rows are made up."""

import datetime as dt
import itertools

import pytest

from shoplake.functions.values import is_clean_money, money, qty
from shoplake.operators.baskets import frequent_product_sets, market_basket_pairs
from shoplake.operators.insights import sales_anomaly_flags


def landed(spark, *contents):
    rows = [(f"bronze/raw/mobile_number=555000000{i}/entry_date=2025-01-01/bills.csv", len(c), dt.datetime(2025, 1, 2), bytearray(c))
            for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_path string, size bigint, modified_at timestamp, content binary")


def status(report):
    return {r.tenant: (r.status, r.n_rows) for r in report.where("entity = 'bills'").collect()}


@pytest.mark.parametrize("text, number, amount, clean", [
    ("12.5", 12.5, True, True), ("NaN", None, False, False), ("Infinity", None, False, False), ("5d", None, False, False),
    ("120\n", 120.0, True, False), ("1" * 20, float("1" * 20), False, False), (" 7 ", 7.0, True, False)])
def test_numbers(spark, text, number, amount, clean):
    r = spark.createDataFrame([(text,)], "t string").select(qty("t"), money("t").isNotNull(), is_clean_money("t")).first()
    assert tuple(r) == (number, amount, clean)


def lines(spark, baskets):
    rows = [(t, b, p, dt.date(2025, 1, 1)) for t, b, ps in baskets for p in ps]
    return spark.createDataFrame(rows, "mobile_number string, bill_id string, product_id string, entry_date date")


def test_baskets_need_three_bills_and_take_large_bills(spark):
    few = lines(spark, [("t", "1", "ab"), ("t", None, "ab")])
    assert market_basket_pairs(few).count() == 0 and frequent_product_sets(few).count() == 0
    assert market_basket_pairs(lines(spark, [("t", "1", "ab"), ("t", "2", "ab"), ("t", None, "ab")])).collect() == [("t", "a", "b", 3)]
    products = [f"p{i:03}" for i in range(200)]
    assert market_basket_pairs(lines(spark, [("t", str(b), products) for b in range(3)])).count() == len(list(itertools.combinations(products, 2)))


def test_a_credit_spike_is_flagged_where_most_days_have_no_credit(spark):
    first = dt.date(2025, 1, 1)
    rows = [(str(i), str(first + dt.timedelta(i)), "100", "0" if i == 40 or i % 9 == 0 else "100", "udhari" if i == 40 or i % 9 == 0 else "cash", "paid") for i in range(80)]
    rows[40] = ("40", rows[40][1], "900", "0", "udhari", "unpaid")
    bills = spark.createDataFrame([(*r, "555", dt.date(2025, 6, 1)) for r in rows],
                                  "bill_id string, bill_date string, total string, paid_amount string, payment_mode string, status string, mobile_number string, entry_date date")
    flagged = {str(r.bill_day): r.reason for r in sales_anomaly_flags(bills).collect()}
    assert "credit_high" in flagged[rows[40][1]]
