-- Bills whose total differs from the sum of their item amounts less discount.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bills GROUP BY 1),
b AS (SELECT DISTINCT s.* FROM silver_bills s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d
      WHERE bill_id IS NOT NULL),
single AS (SELECT * FROM b WHERE (mobile_number, entry_date, bill_id) IN
           (SELECT (mobile_number, entry_date, bill_id) FROM b GROUP BY ALL HAVING count(*) = 1)),
it AS (SELECT mobile_number, entry_date, bill_id, sum(money(amount)) AS items_sum,
              count(*) FILTER (WHERE money(amount) IS NULL) AS bad
       FROM (SELECT DISTINCT * FROM silver_bill_items) WHERE bill_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.mobile_number AS tenant, s.entry_date, s.bill_id, money(s.total) AS total, it.items_sum::DECIMAL(18,2) AS items_sum,
       coalesce(money(s.discount), 0)::DECIMAL(18,2) AS discount,
       (money(s.total) - (it.items_sum - coalesce(money(s.discount), 0)))::DECIMAL(18,2) AS difference
FROM single s JOIN it ON it.mobile_number = s.mobile_number AND it.entry_date = s.entry_date AND it.bill_id = s.bill_id
WHERE it.bad = 0 AND money(s.total) IS NOT NULL AND money(s.total) - (it.items_sum - coalesce(money(s.discount), 0)) <> 0
