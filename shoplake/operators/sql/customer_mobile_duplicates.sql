-- Customers of one shop sharing a mobile number in its newest backup.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_customers GROUP BY 1),
c AS (SELECT DISTINCT s.* FROM silver_customers s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
k AS (SELECT mobile_number AS tenant, customer_id, regexp_replace(coalesce(mobile, ''), '[^0-9]', '', 'g') AS digits FROM c),
m AS (SELECT tenant, customer_id, CASE WHEN length(digits) = 12 AND starts_with(digits, '91') THEN substr(digits, 3)
                                       ELSE digits END AS mobile_key FROM k)
SELECT tenant, mobile_key, list_sort(list(DISTINCT customer_id)) AS customer_ids, count(DISTINCT customer_id) AS n_customers
FROM m WHERE length(mobile_key) = 10 AND customer_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT customer_id) >= 2
