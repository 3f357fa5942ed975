-- Units and value sold per product category and month over every shop's newest backup.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bill_items GROUP BY 1),
i AS (SELECT DISTINCT s.* FROM silver_bill_items s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
b AS (SELECT mobile_number, entry_date, bill_id, min(bill_date) AS bill_date, min(status) AS status FROM silver_bills
      WHERE bill_id IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT mobile_number, entry_date, product_id, min(category) AS category FROM silver_products GROUP BY 1, 2, 3)
SELECT norm(p.category) AS category, strftime(day(b.bill_date), '%Y-%m') AS month, sum(qty(i.quantity)) AS units,
       sum(money(i.amount))::DECIMAL(18,2) AS amount, count(DISTINCT i.mobile_number) AS n_tenants
FROM i JOIN b ON b.mobile_number = i.mobile_number AND b.entry_date = i.entry_date AND b.bill_id = i.bill_id
       LEFT JOIN p ON p.mobile_number = i.mobile_number AND p.entry_date = i.entry_date AND p.product_id = i.product_id
WHERE is_sale(b.status) AND day(b.bill_date) IS NOT NULL
GROUP BY 1, 2
