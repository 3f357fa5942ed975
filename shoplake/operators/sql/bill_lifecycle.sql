-- First and last appearance, snapshot count and content versions of every bill.
SELECT mobile_number AS tenant, bill_id, mobile_number || '_' || bill_id AS global_bill_id, min(entry_date) AS first_seen,
       max(entry_date) AS last_seen, count(DISTINCT entry_date) AS n_snapshots,
       count(DISTINCT (customer_id, bill_date, total, paid_amount, payment_mode, status, discount, note)) AS n_versions
FROM silver_bills WHERE bill_id IS NOT NULL GROUP BY 1, 2
