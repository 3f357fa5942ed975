-- Revenue per shop and month with shop subtotals and a grand total, newest backup of each shop.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bills GROUP BY 1),
b AS (SELECT DISTINCT s.* FROM silver_bills s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
s AS (SELECT mobile_number AS tenant, strftime(day(bill_date), '%Y-%m') AS month, money(total) AS amount, bill_id
      FROM b WHERE is_sale(status) AND day(bill_date) IS NOT NULL)
SELECT tenant, month, sum(amount)::DECIMAL(18,2) AS revenue,
       count(DISTINCT CASE WHEN bill_id IS NOT NULL THEN tenant || chr(31) || bill_id END) AS n_bills
FROM s GROUP BY ROLLUP (tenant, month)
