-- Selling-price changes of each shop's products between consecutive backups.
WITH p AS (SELECT mobile_number, entry_date, product_id, max(money(price)) AS price FROM silver_products
           WHERE product_id IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT mobile_number, entry_date, lag(entry_date) OVER (PARTITION BY mobile_number ORDER BY entry_date) AS prev
      FROM (SELECT DISTINCT mobile_number, entry_date FROM silver_products))
SELECT n.mobile_number AS tenant, n.product_id, n.entry_date, d.prev AS previous_date, o.price AS old_price,
       n.price AS new_price,
       CASE WHEN o.price <> 0 THEN (n.price - o.price)::DOUBLE / o.price::DOUBLE * 100 END AS pct_change
FROM p n JOIN d ON d.mobile_number = n.mobile_number AND d.entry_date = n.entry_date
JOIN p o ON o.mobile_number = n.mobile_number AND o.entry_date = d.prev AND o.product_id = n.product_id
WHERE o.price IS NOT NULL AND n.price IS NOT NULL AND o.price <> n.price
