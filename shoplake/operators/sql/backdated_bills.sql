-- Bills first exported after a backup had already covered their bill date.
WITH f AS (SELECT mobile_number, bill_id, min(entry_date) AS first_seen FROM silver_bills WHERE bill_id IS NOT NULL GROUP BY 1, 2),
fd AS (SELECT f.mobile_number, f.bill_id, f.first_seen, min(day(b.bill_date)) AS bill_date FROM f
       JOIN silver_bills b ON b.mobile_number = f.mobile_number AND b.bill_id = f.bill_id AND b.entry_date = f.first_seen
       GROUP BY 1, 2, 3),
p AS (SELECT fd.*, (SELECT max(entry_date) FROM silver_bills s WHERE s.mobile_number = fd.mobile_number
                    AND s.entry_date < fd.first_seen) AS previous_snapshot FROM fd)
SELECT mobile_number AS tenant, bill_id, bill_date, previous_snapshot, first_seen, (first_seen - bill_date)::INTEGER AS days_late
FROM p WHERE previous_snapshot IS NOT NULL AND bill_date IS NOT NULL AND bill_date <= previous_snapshot
