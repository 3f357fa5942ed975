-- Tenant numbers that become equal without leading zeros, and the ids they would share.
WITH t AS (SELECT mobile_number FROM silver_customers UNION SELECT mobile_number FROM silver_bills
           UNION SELECT mobile_number FROM silver_bill_items UNION SELECT mobile_number FROM silver_products),
g AS (SELECT ltrim(mobile_number, '0') AS canonical, list_sort(list(DISTINCT mobile_number)) AS tenants FROM t
      GROUP BY 1 HAVING count(DISTINCT mobile_number) >= 2),
ck AS (SELECT ltrim(mobile_number, '0') AS canonical, customer_id FROM silver_customers WHERE customer_id IS NOT NULL
       GROUP BY 1, 2 HAVING count(DISTINCT mobile_number) >= 2),
bk AS (SELECT ltrim(mobile_number, '0') AS canonical, bill_id FROM silver_bills WHERE bill_id IS NOT NULL
       GROUP BY 1, 2 HAVING count(DISTINCT mobile_number) >= 2)
SELECT g.canonical, g.tenants, (SELECT count(*) FROM ck WHERE ck.canonical = g.canonical) AS n_customer_keys,
       (SELECT count(*) FROM bk WHERE bk.canonical = g.canonical) AS n_bill_keys
FROM g
