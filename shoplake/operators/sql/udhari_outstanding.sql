-- What each customer owes the shop in its newest backup, from the credit ledger.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_udhari_records GROUP BY 1),
u AS (SELECT DISTINCT s.* FROM silver_udhari_records s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
e AS (SELECT mobile_number AS tenant, customer_id, bill_id, ledger_sign(entry_type) AS sg,
             coalesce(money(amount), 0) AS amt, day(record_date) AS rd
      FROM u WHERE ledger_sign(entry_type) IS NOT NULL AND customer_id IS NOT NULL),
per_bill AS (SELECT tenant, customer_id, bill_id, sum(sg * amt) AS net FROM e WHERE bill_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT e.tenant, e.customer_id,
       sum(CASE WHEN sg = 1 THEN amt ELSE 0 END)::DECIMAL(18,2) AS credit_total,
       sum(CASE WHEN sg = -1 THEN amt ELSE 0 END)::DECIMAL(18,2) AS paid_total,
       (sum(CASE WHEN sg = 1 THEN amt ELSE 0 END) - sum(CASE WHEN sg = -1 THEN amt ELSE 0 END))::DECIMAL(18,2) AS outstanding,
       (SELECT count(*) FROM per_bill p WHERE p.tenant = e.tenant AND p.customer_id = e.customer_id AND p.net > 0) AS n_open_bills,
       max(CASE WHEN sg = -1 THEN rd END) AS last_payment
FROM e GROUP BY 1, 2
