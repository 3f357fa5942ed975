-- Every line of each shop's newest backup with its bill's date and payment mode and its product's category.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bill_items GROUP BY 1),
i AS (SELECT DISTINCT s.* FROM silver_bill_items s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
b AS (SELECT DISTINCT * FROM silver_bills), p AS (SELECT DISTINCT * FROM silver_products)
SELECT i.mobile_number AS tenant, i.entry_date, i.bill_id, i.line_no, i.product_id, i.product_name, p.category,
       qty(i.quantity) AS quantity, money(i.rate) AS rate, money(i.amount) AS amount, day(b.bill_date) AS bill_date,
       norm(b.payment_mode) AS payment_mode
FROM i LEFT JOIN b ON b.mobile_number = i.mobile_number AND b.entry_date = i.entry_date AND b.bill_id = i.bill_id
       LEFT JOIN p ON p.mobile_number = i.mobile_number AND p.entry_date = i.entry_date AND p.product_id = i.product_id
