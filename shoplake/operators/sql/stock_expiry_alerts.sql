-- Stock batches expired or expiring within 30 days of the shop's newest backup.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_stock GROUP BY 1),
s AS (SELECT DISTINCT t.* FROM silver_stock t JOIN latest l ON t.mobile_number = l.mobile_number AND t.entry_date = l.d)
SELECT DISTINCT mobile_number AS tenant, product_id, batch_no, day(expiry_date) AS expiry_date,
       whole(quantity) AS quantity, (day(expiry_date) - entry_date)::INTEGER AS days_left,
       CASE WHEN day(expiry_date) - entry_date < 0 THEN 'expired' ELSE 'expiring' END AS status
FROM s WHERE whole(quantity) > 0 AND day(expiry_date) IS NOT NULL AND day(expiry_date) <= entry_date + 30
