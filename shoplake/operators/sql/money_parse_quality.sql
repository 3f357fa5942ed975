-- Clean, fixable and unusable values of every money column.
WITH v AS (
  SELECT 'silver_bills' AS table_name, 'total' AS column_name, total AS v FROM silver_bills
  UNION ALL SELECT 'silver_bills', 'paid_amount', paid_amount FROM silver_bills
  UNION ALL SELECT 'silver_bills', 'discount', discount FROM silver_bills
  UNION ALL SELECT 'silver_bill_items', 'rate', rate FROM silver_bill_items
  UNION ALL SELECT 'silver_bill_items', 'amount', amount FROM silver_bill_items
  UNION ALL SELECT 'silver_products', 'price', price FROM silver_products
  UNION ALL SELECT 'silver_products', 'mrp', mrp FROM silver_products
  UNION ALL SELECT 'silver_udhari_records', 'amount', amount FROM silver_udhari_records
  UNION ALL SELECT 'silver_stock', 'purchase_rate', purchase_rate FROM silver_stock)
SELECT table_name, column_name,
  count(*) FILTER (WHERE v IS NULL) AS n_null,
  count(*) FILTER (WHERE regexp_full_match(v, '-?[0-9]+(\.[0-9]{1,2})?')) AS n_clean,
  count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '-?[0-9]+(\.[0-9]{1,2})?') AND money(v) IS NOT NULL) AS n_fixable,
  count(*) FILTER (WHERE v IS NOT NULL AND money(v) IS NULL) AS n_bad
FROM v GROUP BY 1, 2
