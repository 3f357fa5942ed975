-- Published rows per gold table.
SELECT 'bills' AS table_name, 'published' AS status, count(*) AS n_rows FROM silver_bills
UNION ALL SELECT 'bill_items', 'published', count(*) FROM silver_bill_items
UNION ALL SELECT 'customers', 'published', count(*) FROM silver_customers
UNION ALL SELECT 'products', 'published', count(*) FROM silver_products
