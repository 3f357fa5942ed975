-- Every distinct bill row with its customer of the same shop and backup date.
WITH b AS (SELECT DISTINCT * FROM silver_bills), c AS (SELECT DISTINCT * FROM silver_customers)
SELECT b.mobile_number AS tenant, b.entry_date, b.bill_id, concat_ws('_', b.mobile_number, b.bill_id) AS global_bill_id,
       concat_ws('_', b.mobile_number, b.customer_id) AS global_customer_id, b.total, c.name AS customer_name, c.village,
       c.customer_id IS NOT NULL AS matched
FROM b LEFT JOIN c ON c.mobile_number = b.mobile_number AND c.entry_date = b.entry_date AND c.customer_id = b.customer_id
