-- Credit sales with money unpaid and no credit entry in the same backup's ledger.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_bills GROUP BY 1),
b AS (SELECT DISTINCT s.* FROM silver_bills s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d)
SELECT b.mobile_number AS tenant, b.entry_date, b.bill_id, b.customer_id,
       (money(total) - money(paid_amount))::DECIMAL(18,2) AS unpaid
FROM b
WHERE norm(payment_mode) = 'udhari' AND is_sale(status) AND bill_id IS NOT NULL
  AND money(total) - money(paid_amount) > 0
  AND NOT EXISTS (SELECT 1 FROM silver_udhari_records u WHERE u.mobile_number = b.mobile_number
                  AND u.entry_date = b.entry_date AND u.bill_id = b.bill_id AND ledger_sign(u.entry_type) = 1)
