-- Customers whose outstanding credit exceeds the credit limit recorded in the same backup.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_udhari_records GROUP BY 1),
u AS (SELECT DISTINCT s.* FROM silver_udhari_records s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
o AS (SELECT mobile_number, entry_date, customer_id,
             sum(ledger_sign(entry_type) * coalesce(money(amount), 0))::DECIMAL(18,2) AS outstanding
      FROM u WHERE ledger_sign(entry_type) IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT mobile_number, entry_date, customer_id, max(money(credit_limit)) AS credit_limit FROM silver_customers
      GROUP BY 1, 2, 3)
SELECT o.mobile_number AS tenant, o.customer_id, o.outstanding, c.credit_limit,
       (o.outstanding - c.credit_limit)::DECIMAL(18,2) AS excess
FROM o JOIN c ON c.mobile_number = o.mobile_number AND c.entry_date = o.entry_date AND c.customer_id = o.customer_id
WHERE c.credit_limit IS NOT NULL AND o.outstanding > c.credit_limit
