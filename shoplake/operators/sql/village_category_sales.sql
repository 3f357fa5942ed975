-- Sales per shop, customer village and product category over each shop's newest backup.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bill_items GROUP BY 1),
i AS (SELECT DISTINCT s.* FROM silver_bill_items s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
b AS (SELECT mobile_number, entry_date, bill_id, min(customer_id) AS customer_id, min(status) AS status FROM silver_bills
      WHERE bill_id IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT mobile_number, entry_date, customer_id, min(village) AS village FROM silver_customers
      WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT mobile_number, entry_date, product_id, min(category) AS category FROM silver_products GROUP BY 1, 2, 3)
SELECT i.mobile_number AS tenant, ws_trim(c.village) AS village, norm(p.category) AS category,
       sum(money(i.amount))::DECIMAL(18,2) AS amount, count(*) AS n_lines
FROM i LEFT JOIN b ON b.mobile_number = i.mobile_number AND b.entry_date = i.entry_date AND b.bill_id = i.bill_id
       LEFT JOIN c ON c.mobile_number = i.mobile_number AND c.entry_date = i.entry_date AND c.customer_id = b.customer_id
       LEFT JOIN p ON p.mobile_number = i.mobile_number AND p.entry_date = i.entry_date AND p.product_id = i.product_id
WHERE is_sale(b.status)
GROUP BY 1, 2, 3
