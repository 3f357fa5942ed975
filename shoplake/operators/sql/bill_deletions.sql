-- Bills present in one backup and absent from the shop's next backup.
WITH dates AS (SELECT DISTINCT mobile_number, entry_date FROM silver_bills),
nxt AS (SELECT mobile_number, entry_date, lead(entry_date) OVER (PARTITION BY mobile_number ORDER BY entry_date) AS next_date
        FROM dates),
b AS (SELECT mobile_number, entry_date, bill_id, max(money(total)) AS total FROM silver_bills WHERE bill_id IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT b.mobile_number AS tenant, b.bill_id, b.entry_date AS last_seen, n.next_date AS deleted_by, b.total
FROM b JOIN nxt n ON n.mobile_number = b.mobile_number AND n.entry_date = b.entry_date
WHERE n.next_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM b b2 WHERE b2.mobile_number = b.mobile_number
      AND b2.entry_date = n.next_date AND b2.bill_id = b.bill_id)
