-- Distinct bill rows cast to typed columns with the first problem found.
SELECT mobile_number AS tenant, entry_date, bill_id, concat_ws('_', mobile_number, bill_id) AS global_bill_id,
       concat_ws('_', mobile_number, customer_id) AS global_customer_id, day(bill_date) AS bill_date, money(total) AS total,
       money(paid_amount) AS paid_amount, money(discount) AS discount, norm(payment_mode) AS payment_mode,
       norm(status) AS status,
       CASE WHEN bill_id IS NULL THEN 'null_bill_id' WHEN day(bill_date) IS NULL THEN 'bad_bill_date'
            WHEN money(total) IS NULL THEN 'bad_total' END AS problem
FROM (SELECT DISTINCT * FROM silver_bills)
