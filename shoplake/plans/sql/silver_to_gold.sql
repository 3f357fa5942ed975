-- Rows per gold table, source system and backup date.
SELECT 'bills' AS table_name, mobile_number AS source_system, entry_date, count(*) AS n_rows FROM silver_bills GROUP BY 2, 3
UNION ALL SELECT 'bill_items', mobile_number, entry_date, count(*) FROM silver_bill_items GROUP BY 2, 3
UNION ALL SELECT 'customers', mobile_number, entry_date, count(*) FROM silver_customers GROUP BY 2, 3
UNION ALL SELECT 'products', mobile_number, entry_date, count(*) FROM silver_products GROUP BY 2, 3
