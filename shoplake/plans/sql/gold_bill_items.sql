-- Gold bill items: every silver row with source_system and tenant-qualified keys.
SELECT * EXCLUDE (entry_date), concat_ws('_', mobile_number, bill_id) AS global_bill_id,
       concat_ws('_', mobile_number, product_id) AS global_product_id, mobile_number AS source_system, entry_date
FROM silver_bill_items
