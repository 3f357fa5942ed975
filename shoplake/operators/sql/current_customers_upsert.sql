-- The maintained customer table after merging every snapshot in date order.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY mobile_number, entry_date, customer_id ORDER BY created_at DESC NULLS LAST,
             name DESC NULLS LAST, mobile DESC NULLS LAST, village DESC NULLS LAST, credit_limit DESC NULLS LAST) AS rn
           FROM silver_customers WHERE customer_id IS NOT NULL),
v AS (SELECT * FROM r WHERE rn = 1),
k AS (SELECT mobile_number, customer_id, min(entry_date) AS first_seen, max(entry_date) AS last_seen FROM v GROUP BY 1, 2),
latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_customers GROUP BY 1)
SELECT k.mobile_number AS tenant, k.customer_id, v.name, v.mobile, v.village, v.credit_limit, k.first_seen, k.last_seen,
       k.last_seen < l.d AS removed
FROM k JOIN v ON v.mobile_number = k.mobile_number AND v.customer_id = k.customer_id AND v.entry_date = k.last_seen
JOIN latest l ON l.mobile_number = k.mobile_number
