-- Revenue of each shop-month split by payment mode with each mode's share.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bills GROUP BY 1),
b AS (SELECT DISTINCT s.* FROM silver_bills s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
g AS (SELECT mobile_number AS tenant, strftime(day(bill_date), '%Y-%m') AS month, norm(payment_mode) AS payment_mode,
             count(*) AS n_bills, sum(money(total))::DECIMAL(18,2) AS revenue
      FROM b WHERE is_sale(status) AND day(bill_date) IS NOT NULL AND money(total) IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT tenant, month, payment_mode, n_bills, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY tenant, month) <> 0
            THEN revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY tenant, month))::DOUBLE END AS share
FROM g
