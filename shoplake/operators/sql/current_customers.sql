-- Each shop's customers in its newest backup, one row per customer id.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_customers GROUP BY 1),
c AS (SELECT DISTINCT s.* FROM silver_customers s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d
      WHERE customer_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY mobile_number, customer_id ORDER BY created_at DESC NULLS LAST,
             name DESC NULLS LAST, mobile DESC NULLS LAST, village DESC NULLS LAST, credit_limit DESC NULLS LAST) AS rn FROM c)
SELECT mobile_number AS tenant, customer_id, mobile_number || '_' || customer_id AS global_customer_id, name, mobile,
       village, credit_limit, created_at, entry_date AS as_of
FROM r WHERE rn = 1
