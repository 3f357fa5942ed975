-- Product pairs bought together on at least three bills of a shop's newest backup.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bill_items GROUP BY 1),
i AS (SELECT DISTINCT s.mobile_number AS tenant, s.bill_id, s.product_id FROM silver_bill_items s
      JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d WHERE s.product_id IS NOT NULL)
SELECT a.tenant, a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_bills
FROM i a JOIN i b ON a.tenant = b.tenant AND a.bill_id IS NOT DISTINCT FROM b.bill_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3 HAVING count(*) >= 3
