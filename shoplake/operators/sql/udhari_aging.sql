-- Open credit per shop in past-due buckets.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_udhari_records GROUP BY 1),
u AS (SELECT DISTINCT s.* FROM silver_udhari_records s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
b AS (SELECT mobile_number AS tenant, entry_date, bill_id,
             sum(ledger_sign(entry_type) * coalesce(money(amount), 0)) AS open,
             min(CASE WHEN ledger_sign(entry_type) = 1 THEN day(due_date) END) AS due
      FROM u WHERE ledger_sign(entry_type) IS NOT NULL AND bill_id IS NOT NULL GROUP BY 1, 2, 3),
a AS (SELECT tenant, open, CASE WHEN due IS NULL OR entry_date - due <= 0 THEN 'current'
                                 WHEN entry_date - due <= 30 THEN '1-30'
                                 WHEN entry_date - due <= 60 THEN '31-60'
                                 WHEN entry_date - due <= 90 THEN '61-90' ELSE '90+' END AS bucket
      FROM b WHERE open > 0)
SELECT tenant, bucket, count(*) AS n_bills, sum(open)::DECIMAL(18,2) AS open_amount FROM a GROUP BY 1, 2
