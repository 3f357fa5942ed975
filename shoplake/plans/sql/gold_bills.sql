-- Gold bills: every silver row with source_system and tenant-qualified keys.
SELECT * EXCLUDE (entry_date), concat_ws('_', mobile_number, customer_id) AS global_customer_id,
       concat_ws('_', mobile_number, bill_id) AS global_bill_id, mobile_number AS source_system, entry_date
FROM silver_bills
