-- Bills whose customer is missing from the same snapshot's customer dump.
SELECT DISTINCT b.mobile_number AS tenant, b.entry_date, b.bill_id, b.customer_id,
       b.mobile_number || '_' || b.customer_id AS global_customer_id
FROM silver_bills b
WHERE b.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.mobile_number = b.mobile_number
      AND c.entry_date = b.entry_date AND c.customer_id = b.customer_id)
