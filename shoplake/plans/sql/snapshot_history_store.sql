-- Each distinct bill row of a shop once per series of successive backups that hold it equally often.
WITH n AS (SELECT mobile_number, entry_date, row_number() OVER (PARTITION BY mobile_number ORDER BY entry_date) AS backup
           FROM (SELECT DISTINCT mobile_number, entry_date FROM silver_bills)),
r AS (SELECT s.* EXCLUDE (retailer_id), n.backup, count(*) AS copies
      FROM silver_bills s JOIN n ON s.mobile_number = n.mobile_number AND s.entry_date = n.entry_date GROUP BY ALL),
g AS (SELECT *, backup - row_number() OVER (PARTITION BY mobile_number, bill_id, customer_id, bill_date, total, paid_amount,
             payment_mode, status, discount, note, created_at, copies ORDER BY backup) AS stretch FROM r)
SELECT mobile_number AS tenant, bill_id, customer_id, bill_date, total, paid_amount, payment_mode, status, discount, note, created_at,
       min(entry_date) AS first_date, max(entry_date) AS last_date, copies
FROM g GROUP BY mobile_number, bill_id, customer_id, bill_date, total, paid_amount, payment_mode, status, discount, note, created_at,
         copies, stretch
