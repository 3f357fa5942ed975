-- Bill item groups whose bill is missing from the same snapshot.
SELECT i.mobile_number AS tenant, i.entry_date, i.bill_id, count(*) AS n_items
FROM silver_bill_items i
WHERE i.bill_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_bills b WHERE b.mobile_number = i.mobile_number
      AND b.entry_date = i.entry_date AND b.bill_id = i.bill_id)
GROUP BY 1, 2, 3
