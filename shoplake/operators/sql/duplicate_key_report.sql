-- Ids with two or more distinct rows inside one snapshot.
WITH ids AS (
  SELECT 'bills' AS table_name, mobile_number, entry_date, bill_id AS id, count(*) AS n
    FROM (SELECT DISTINCT * FROM silver_bills) WHERE bill_id IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'customers', mobile_number, entry_date, customer_id, count(*)
    FROM (SELECT DISTINCT * FROM silver_customers) WHERE customer_id IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'products', mobile_number, entry_date, product_id, count(*)
    FROM (SELECT DISTINCT * FROM silver_products) WHERE product_id IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'bill_items', mobile_number, entry_date, bill_id || '#' || line_no, count(*)
    FROM (SELECT DISTINCT * FROM silver_bill_items) WHERE bill_id IS NOT NULL AND line_no IS NOT NULL GROUP BY ALL)
SELECT table_name, mobile_number AS tenant, entry_date, id, n AS n_distinct_rows FROM ids WHERE n >= 2
