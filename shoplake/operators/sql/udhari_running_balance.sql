-- Each customer's ledger in book order with the running balance, newest backup of each shop.
WITH latest AS (SELECT mobile_number, max(entry_date) AS d FROM silver_udhari_records GROUP BY 1),
u AS (SELECT DISTINCT s.* FROM silver_udhari_records s JOIN latest l ON s.mobile_number = l.mobile_number AND s.entry_date = l.d),
e AS (SELECT mobile_number AS tenant, customer_id, record_id, day(record_date) AS record_date,
             (ledger_sign(entry_type) * coalesce(money(amount), 0))::DECIMAL(18,2) AS signed_amount
      FROM u WHERE ledger_sign(entry_type) IS NOT NULL AND customer_id IS NOT NULL AND record_id IS NOT NULL
        AND day(record_date) IS NOT NULL)
SELECT tenant, customer_id, seq, record_id, record_date, signed_amount,
       (sum(signed_amount) OVER (PARTITION BY tenant, customer_id ORDER BY seq))::DECIMAL(18,2) AS balance
FROM (SELECT *, row_number() OVER (PARTITION BY tenant, customer_id ORDER BY record_date,
             TRY_CAST(record_id AS DECIMAL(38,6)) NULLS LAST, record_id, signed_amount)::INTEGER AS seq FROM e)
