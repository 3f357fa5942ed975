"""Approximate reports stay within their stated error bounds of exact answers computed in DuckDB."""

import math

import duckdb

from shoplake import queries
from shoplake.operators.reference_sql import reference_sql


def exact(sql, data_dir):
    con = duckdb.connect()
    for t in ("silver_bills", "silver_bill_items"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    con.execute(reference_sql("daily_tenant_sales").split("WITH latest")[0])
    return con.sql(sql).fetchall()


def test_distinct_customers_within_bounds(spark, data_dir):
    d = str(data_dir / "sf0.01")
    want = dict(exact("SELECT mobile_number, count(DISTINCT customer_id) FROM silver_bills GROUP BY 1 "
                      "UNION ALL SELECT NULL, count(DISTINCT (mobile_number, customer_id)) FROM silver_bills "
                      "WHERE customer_id IS NOT NULL", d))
    got = {r.tenant: r.approx_customers for r in queries.approx_distinct_customers(spark, d).collect()}
    assert set(got) == set(want)
    for t, n in want.items():
        assert abs(got[t] - n) <= (2 if n < 40 else 0.05 * n) and (n == 0 or got[t] > 0)


def test_quantiles_within_rank_bounds(spark, data_dir):
    d = str(data_dir / "sf0.01")
    vals = exact("WITH l AS (SELECT mobile_number, max(entry_date) d FROM silver_bills GROUP BY 1), "
                 "b AS (SELECT DISTINCT s.* FROM silver_bills s JOIN l ON s.mobile_number = l.mobile_number "
                 "AND s.entry_date = l.d) SELECT mobile_number, list(money(total)::DOUBLE ORDER BY money(total)) "
                 "FROM b WHERE is_sale(status) AND money(total) IS NOT NULL GROUP BY 1", d)
    got = {r.tenant: r for r in queries.bill_total_quantiles(spark, d).collect()}
    assert set(got) == {t for t, _ in vals}
    for t, xs in vals:
        n = len(xs)
        assert got[t].n_values == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            target, slack = math.ceil(q * n), max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(r - target) <= slack for r in ranks), (t, q, v)


def test_heavy_hitters_within_bounds(spark, data_dir):
    d = str(data_dir / "sf0.01")
    rows = exact("WITH l AS (SELECT mobile_number, max(entry_date) d FROM silver_bill_items GROUP BY 1), "
                 "i AS (SELECT DISTINCT s.* FROM silver_bill_items s JOIN l ON s.mobile_number = l.mobile_number "
                 "AND s.entry_date = l.d WHERE product_id IS NOT NULL) "
                 "SELECT mobile_number, product_id, count(*), sum(count(*)) OVER (PARTITION BY mobile_number) "
                 "FROM i GROUP BY 1, 2", d)
    got = {(r.tenant, r.product_id): r.approx_lines for r in queries.approx_top_products(spark, d).collect()}
    for t, p, c, n in rows:
        if c >= 0.05 * n:
            assert (t, p) in got and c - 0.01 * n <= got[(t, p)] <= c
        if c < 0.04 * n:
            assert (t, p) not in got
