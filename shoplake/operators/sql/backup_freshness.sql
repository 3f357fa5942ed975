-- Snapshot count, longest gap and staleness of each shop's backups (as of 2025-12-31).
WITH d AS (SELECT mobile_number, entry_date FROM silver_bills UNION SELECT mobile_number, entry_date FROM silver_customers
           UNION SELECT mobile_number, entry_date FROM silver_products),
g AS (SELECT mobile_number, entry_date, entry_date - lag(entry_date) OVER (PARTITION BY mobile_number ORDER BY entry_date) AS gap FROM d)
SELECT mobile_number AS tenant, min(entry_date) AS first_date, max(entry_date) AS last_date, count(*) AS n_snapshots,
       coalesce(max(gap), 0)::INTEGER AS max_gap_days, (DATE '2025-12-31' - max(entry_date))::INTEGER AS days_since_last
FROM g GROUP BY 1
