-- Rows exported for shop 5550000000 per gold table and backup date.
SELECT 'bills' AS table_name, entry_date, count(*) AS n_rows FROM silver_bills WHERE mobile_number = '5550000000' GROUP BY 2
UNION ALL SELECT 'bill_items', entry_date, count(*) FROM silver_bill_items WHERE mobile_number = '5550000000' GROUP BY 2
UNION ALL SELECT 'customers', entry_date, count(*) FROM silver_customers WHERE mobile_number = '5550000000' GROUP BY 2
UNION ALL SELECT 'products', entry_date, count(*) FROM silver_products WHERE mobile_number = '5550000000' GROUP BY 2
