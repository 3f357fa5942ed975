-- Days since each known customer's previous purchase.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bills GROUP BY 1),
b AS (SELECT DISTINCT s.* FROM silver_bills s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
p AS (SELECT mobile_number AS tenant, customer_id, bill_id, min(day(bill_date)) AS bill_date
      FROM b WHERE is_sale(status) AND customer_id IS NOT NULL AND bill_id IS NOT NULL AND day(bill_date) IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT tenant, customer_id, bill_id, bill_date,
       row_number() OVER w::INTEGER AS purchase_no,
       (bill_date - lag(bill_date) OVER w)::INTEGER AS days_since_previous
FROM p WINDOW w AS (PARTITION BY tenant, customer_id ORDER BY bill_date, bill_id)
