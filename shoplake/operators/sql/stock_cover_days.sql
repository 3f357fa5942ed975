-- Days of cover of each stocked product at its sales rate over the last 90 days.
WITH ls AS (SELECT mobile_number, max(entry_date) AS d FROM silver_stock GROUP BY 1),
s AS (SELECT DISTINCT t.* FROM silver_stock t JOIN ls ON t.mobile_number = ls.mobile_number AND t.entry_date = ls.d),
oh AS (SELECT mobile_number, entry_date AS as_of, product_id, sum(whole(quantity)) AS on_hand FROM s
       WHERE product_id IS NOT NULL GROUP BY 1, 2, 3),
li AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bill_items GROUP BY 1),
i AS (SELECT DISTINCT t.* FROM silver_bill_items t JOIN li ON t.mobile_number = li.mobile_number AND t.entry_date = li.d),
sold AS (SELECT i.mobile_number, i.product_id, sum(qty(i.quantity)) AS sold_90 FROM i
         WHERE EXISTS (SELECT 1 FROM silver_bills b JOIN ls ON b.mobile_number = ls.mobile_number
                       WHERE b.mobile_number = i.mobile_number AND b.entry_date = i.entry_date AND b.bill_id = i.bill_id
                         AND is_sale(b.status) AND day(b.bill_date) BETWEEN ls.d - 89 AND ls.d)
         GROUP BY 1, 2)
SELECT oh.mobile_number AS tenant, oh.product_id, oh.on_hand, coalesce(sold.sold_90, 0.0) AS sold_90,
       CASE WHEN coalesce(sold.sold_90, 0) <> 0 THEN oh.on_hand / (sold.sold_90 / 90.0) END AS cover_days
FROM oh LEFT JOIN sold ON sold.mobile_number = oh.mobile_number AND sold.product_id = oh.product_id
