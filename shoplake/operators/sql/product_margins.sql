-- Sales less purchase cost per shop, product and month of every shop's newest backup.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bill_items GROUP BY 1),
i AS (SELECT DISTINCT s.* FROM silver_bill_items s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
b AS (SELECT mobile_number, entry_date, bill_id, min(bill_date) AS bill_date, min(status) AS status FROM silver_bills GROUP BY 1, 2, 3),
c AS (SELECT mobile_number, entry_date, product_id, avg(money(purchase_rate)::DOUBLE) AS unit_cost
      FROM (SELECT DISTINCT * FROM silver_stock) GROUP BY 1, 2, 3)
SELECT i.mobile_number AS tenant, i.product_id, strftime(day(b.bill_date), '%Y-%m') AS month,
       sum(money(i.amount))::DECIMAL(18,2) AS revenue, sum(qty(i.quantity) * c.unit_cost) AS cost,
       sum(money(i.amount))::DOUBLE - sum(qty(i.quantity) * c.unit_cost) AS margin
FROM i JOIN b ON b.mobile_number = i.mobile_number AND b.entry_date = i.entry_date AND b.bill_id = i.bill_id
       LEFT JOIN c ON c.mobile_number = i.mobile_number AND c.entry_date = i.entry_date AND c.product_id = i.product_id
WHERE is_sale(b.status) AND day(b.bill_date) IS NOT NULL AND i.product_id IS NOT NULL
      AND qty(i.quantity) IS NOT NULL AND money(i.amount) IS NOT NULL
GROUP BY 1, 2, 3
