-- Purchases of each known customer in the shop's newest backup.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bills GROUP BY 1),
b AS (SELECT DISTINCT s.* FROM silver_bills s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
g AS (SELECT mobile_number AS tenant, customer_id, count(DISTINCT bill_id) AS n_bills,
             sum(money(total))::DECIMAL(18,2) AS total_spend, min(day(bill_date)) AS first_bill,
             max(day(bill_date)) AS last_bill
      FROM b WHERE is_sale(status) AND customer_id IS NOT NULL GROUP BY 1, 2)
SELECT tenant, customer_id, tenant || '_' || customer_id AS global_customer_id, n_bills, total_spend,
       CASE WHEN n_bills > 0 THEN total_spend::DOUBLE / n_bills END AS avg_bill, first_bill, last_bill
FROM g
