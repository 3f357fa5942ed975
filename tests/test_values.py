"""Value parsers against plain-Python statements of the same rules, on hand-made odd values."""

import datetime as dt
import re
from decimal import Decimal

from shoplake.functions.paths import folder_date, rejection_reason
from shoplake.functions.values import day, mobile_key, money, qty, whole


def py_money(x):
    if x is None:
        return None
    t = x.strip()
    if t.startswith("₹"):
        t = t[1:]
    t = t.replace(",", "")
    if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", t):
        return Decimal(t).quantize(Decimal("0.01"))
    return None


def py_day(x):
    if x is None:
        return None
    t = x.strip()
    for s, f in ((t[:10], "%Y-%m-%d"), (t, "%d/%m/%Y")):
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}" if f == "%Y-%m-%d" else r"\d{2}/\d{2}/\d{4}", s):
            try:
                return dt.datetime.strptime(s, f).date()
            except ValueError:
                pass
    return None


MONEY = ["1,234.00", " 120.50 ", "120.5", "₹120.00", "NA", None, "", "-5", "12.345", "₹₹1", "1.", "₹ 12", "0.00",
         "9,99,999.99", "abc", "\t42\n"]
DAYS = ["2025-07-01", "2025-07-01 10:22:33", "01/07/2025", "31/02/2025", "0000-00-00", "NULL", None, " 2024-02-29 ",
        "2023-02-29", "1/7/2025", "2025-13-01", "29/02/2024"]


def test_money_matches_rule(spark):
    df = spark.createDataFrame([(v,) for v in MONEY], "v string")
    got = {r.v: r.m for r in df.select("v", money("v").alias("m")).collect()}
    for v in MONEY:
        assert got[v] == py_money(v), v


def test_day_matches_rule(spark):
    df = spark.createDataFrame([(v,) for v in DAYS], "v string")
    got = {r.v: r.d for r in df.select("v", day("v").alias("d")).collect()}
    for v in DAYS:
        assert got[v] == py_day(v), v


def test_qty_whole_and_mobile(spark):
    # Made-up phone numbers.
    df = spark.createDataFrame([(" 2.5 ", "12", "+91 55512 34567"), ("x", "12.0", "5551234567"), (None, " 7 ", "123")],
                               "q string, w string, m string")
    rows = df.select(qty("q").alias("q"), whole("w").alias("w"), mobile_key("m").alias("m")).collect()
    assert [(r.q, r.w, r.m) for r in rows] == [(2.5, 12, "5551234567"), (None, None, "5551234567"), (None, 7, None)]


def py_folder_date(name):
    m = re.match(r"^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])(1[0-2]|0[1-9]|[1-9])(?!0000)([0-9]{4})$", name)
    if not m or name.endswith("\n"):
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1).strip()))
    except ValueError:
        return None


def test_folder_date_against_python_on_all_short_names(spark):
    names = [f"{d}{m}{y}" for d in ["1", "01", "10", "29", "31", " 1", "3"] for m in ["1", "01", "2", "02", "12", "13"]
             for y in ["2024", "2025", "0000", "0001"]]
    names += ["1072025", "112025", "29022024", "29022025", "31022025", "2025-07-01", "010725", "01070000", "24072025"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: r.d for r in df.select("n", folder_date("n").alias("d")).collect()}
    for n in names:
        assert got[n] == py_folder_date(n), n
    assert got["1072025"] == dt.date(2025, 7, 10) and got["112025"] == dt.date(2025, 1, 1)


def test_member_rejection_reasons(spark):
    cases = {
        "9000000001/24072025/bills.csv": None,
        "९००१/24072025/bills.csv": None,
        "/x.csv": "unsafe_path",
        "../x.csv": "unsafe_path",
        "a/../b/c.csv": "unsafe_path",
        "9000000001/bills.csv": "bad_depth",
        "backup/9000000001/24072025/bills.csv": "bad_depth",
        "+91900/24072025/bills.csv": "bad_tenant",
        "9000000001/31022025/bills.csv": "bad_date",
        "9000000001/24072025/bills.CSV": "bad_suffix",
    }
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = {r.m: r.r for r in df.select("m", rejection_reason("m").alias("r")).collect()}
    assert got == cases
