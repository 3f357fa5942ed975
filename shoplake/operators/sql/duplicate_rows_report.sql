-- Snapshots whose rows contain exact repeats.
WITH c AS (
  SELECT 'bills' AS table_name, mobile_number, entry_date, count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM silver_bills x WHERE x.mobile_number = t.mobile_number AND x.entry_date = t.entry_date)) AS n_distinct FROM silver_bills t GROUP BY 2, 3
  UNION ALL SELECT 'bill_items', mobile_number, entry_date, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM silver_bill_items x WHERE x.mobile_number = t.mobile_number AND x.entry_date = t.entry_date)) FROM silver_bill_items t GROUP BY 2, 3
  UNION ALL SELECT 'customers', mobile_number, entry_date, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM silver_customers x WHERE x.mobile_number = t.mobile_number AND x.entry_date = t.entry_date)) FROM silver_customers t GROUP BY 2, 3
  UNION ALL SELECT 'products', mobile_number, entry_date, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM silver_products x WHERE x.mobile_number = t.mobile_number AND x.entry_date = t.entry_date)) FROM silver_products t GROUP BY 2, 3
  UNION ALL SELECT 'udhari_records', mobile_number, entry_date, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM silver_udhari_records x WHERE x.mobile_number = t.mobile_number AND x.entry_date = t.entry_date)) FROM silver_udhari_records t GROUP BY 2, 3
  UNION ALL SELECT 'stock', mobile_number, entry_date, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM silver_stock x WHERE x.mobile_number = t.mobile_number AND x.entry_date = t.entry_date)) FROM silver_stock t GROUP BY 2, 3)
SELECT table_name, mobile_number AS tenant, entry_date, n_rows, n_distinct, n_rows - n_distinct AS n_extra FROM c
WHERE n_rows > n_distinct
