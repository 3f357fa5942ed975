-- Each shop's customer list from its newest backup taken on or before 2025-06-30.
WITH snap AS (SELECT mobile_number, max(entry_date) AS d FROM silver_customers WHERE entry_date <= DATE '2025-06-30' GROUP BY 1),
c AS (SELECT DISTINCT s.* FROM silver_customers s JOIN snap ON s.mobile_number = snap.mobile_number AND s.entry_date = snap.d
      WHERE customer_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY mobile_number, customer_id ORDER BY created_at DESC NULLS LAST,
             name DESC NULLS LAST, mobile DESC NULLS LAST, village DESC NULLS LAST, credit_limit DESC NULLS LAST) AS rn FROM c)
SELECT mobile_number AS tenant, customer_id, name, mobile, village, credit_limit, entry_date AS snapshot_date FROM r WHERE rn = 1
