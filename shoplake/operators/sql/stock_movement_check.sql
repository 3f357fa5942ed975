-- Stock of successive backups against the units sold between them.
WITH dates AS (SELECT mobile_number, entry_date, lag(entry_date) OVER (PARTITION BY mobile_number ORDER BY entry_date) AS previous_date
               FROM (SELECT DISTINCT mobile_number, entry_date FROM silver_stock)),
s AS (SELECT mobile_number, entry_date, product_id, sum(coalesce(whole(quantity), 0)) AS q
      FROM (SELECT DISTINCT * FROM silver_stock) WHERE product_id IS NOT NULL GROUP BY 1, 2, 3),
seen AS (SELECT DISTINCT d.mobile_number, d.entry_date, d.previous_date, s.product_id FROM dates d
         JOIN s ON s.mobile_number = d.mobile_number AND s.entry_date IN (d.entry_date, d.previous_date)
         WHERE d.previous_date IS NOT NULL),
b AS (SELECT mobile_number, entry_date, bill_id, min(bill_date) AS bill_date, min(status) AS status FROM silver_bills GROUP BY 1, 2, 3),
sales AS (SELECT i.mobile_number, i.entry_date, i.product_id, sum(qty(i.quantity)) AS units
          FROM (SELECT DISTINCT * FROM silver_bill_items) i
          JOIN b ON b.mobile_number = i.mobile_number AND b.entry_date = i.entry_date AND b.bill_id = i.bill_id
          JOIN dates d ON d.mobile_number = i.mobile_number AND d.entry_date = i.entry_date
          WHERE is_sale(b.status) AND day(b.bill_date) > d.previous_date AND day(b.bill_date) <= d.entry_date GROUP BY 1, 2, 3),
r AS (SELECT e.*, coalesce(o.q, 0) AS opening, coalesce(c.q, 0) AS closing,
             CASE WHEN (e.mobile_number, e.entry_date) IN (SELECT (mobile_number, entry_date) FROM silver_bill_items)
                  THEN coalesce(x.units, 0) END AS sold
      FROM seen e
      LEFT JOIN s o ON o.mobile_number = e.mobile_number AND o.entry_date = e.previous_date AND o.product_id = e.product_id
      LEFT JOIN s c ON c.mobile_number = e.mobile_number AND c.entry_date = e.entry_date AND c.product_id = e.product_id
      LEFT JOIN sales x ON x.mobile_number = e.mobile_number AND x.entry_date = e.entry_date AND x.product_id = e.product_id)
SELECT mobile_number AS tenant, entry_date, previous_date, product_id, opening::BIGINT AS opening, closing::BIGINT AS closing,
       sold, closing - opening + sold AS unexplained
FROM r
