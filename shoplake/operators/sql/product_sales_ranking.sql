-- Ten best-selling products of each shop by amount in its newest backup.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bill_items GROUP BY 1),
i AS (SELECT DISTINCT s.* FROM silver_bill_items s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
g AS (SELECT mobile_number AS tenant, product_id, sum(money(amount))::DECIMAL(18,2) AS amount, sum(qty(quantity)) AS units,
             min(product_name) AS product_name
      FROM i WHERE product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY amount DESC NULLS LAST, product_id)::INTEGER AS rank FROM g)
SELECT tenant, rank, product_id, product_name, units, amount FROM r WHERE rank <= 10
