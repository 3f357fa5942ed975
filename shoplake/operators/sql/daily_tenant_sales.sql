-- Daily bills, revenue and money collected per shop from its newest backup.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bills GROUP BY 1),
b AS (SELECT DISTINCT s.* FROM silver_bills s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d)
SELECT mobile_number AS tenant, day(bill_date) AS bill_day, count(DISTINCT bill_id) AS n_bills,
       coalesce(sum(money(total)), 0)::DECIMAL(18,2) AS revenue,
       coalesce(sum(money(paid_amount)), 0)::DECIMAL(18,2) AS collected
FROM b WHERE is_sale(status) AND day(bill_date) IS NOT NULL
GROUP BY 1, 2
