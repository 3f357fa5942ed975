-- Customers inserted, updated and deleted between consecutive backups of each shop.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY mobile_number, entry_date, customer_id ORDER BY created_at DESC NULLS LAST,
             name DESC NULLS LAST, mobile DESC NULLS LAST, village DESC NULLS LAST, credit_limit DESC NULLS LAST) AS rn
           FROM silver_customers WHERE customer_id IS NOT NULL),
v AS (SELECT mobile_number, entry_date, customer_id, name, mobile, village, credit_limit FROM r WHERE rn = 1),
d AS (SELECT mobile_number, entry_date, lag(entry_date) OVER (PARTITION BY mobile_number ORDER BY entry_date) AS prev
      FROM (SELECT DISTINCT mobile_number, entry_date FROM silver_customers)),
pairs AS (SELECT * FROM d WHERE prev IS NOT NULL),
cur AS (SELECT p.mobile_number, p.entry_date, p.prev, v.* EXCLUDE (mobile_number, entry_date) FROM pairs p
        JOIN v ON v.mobile_number = p.mobile_number AND v.entry_date = p.entry_date),
old AS (SELECT p.mobile_number, p.entry_date, p.prev, v.* EXCLUDE (mobile_number, entry_date) FROM pairs p
        JOIN v ON v.mobile_number = p.mobile_number AND v.entry_date = p.prev)
SELECT coalesce(c.mobile_number, o.mobile_number) AS tenant, coalesce(c.entry_date, o.entry_date) AS entry_date,
       coalesce(c.prev, o.prev) AS previous_date, coalesce(c.customer_id, o.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'inserted' WHEN c.customer_id IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM cur c FULL OUTER JOIN old o ON c.mobile_number = o.mobile_number AND c.entry_date = o.entry_date
     AND c.customer_id = o.customer_id
WHERE o.customer_id IS NULL OR c.customer_id IS NULL
   OR (c.name, c.mobile, c.village, c.credit_limit) IS DISTINCT FROM (o.name, o.mobile, o.village, o.credit_limit)
