-- Row counts of the four gold entities per tenant backup.
WITH snaps AS (SELECT mobile_number, entry_date FROM silver_bills UNION SELECT mobile_number, entry_date FROM silver_bill_items
               UNION SELECT mobile_number, entry_date FROM silver_customers UNION SELECT mobile_number, entry_date FROM silver_products)
SELECT s.mobile_number AS tenant, s.entry_date,
  (SELECT count(*) FROM silver_bills t WHERE t.mobile_number = s.mobile_number AND t.entry_date = s.entry_date) AS n_bills,
  (SELECT count(*) FROM silver_bill_items t WHERE t.mobile_number = s.mobile_number AND t.entry_date = s.entry_date) AS n_bill_items,
  (SELECT count(*) FROM silver_customers t WHERE t.mobile_number = s.mobile_number AND t.entry_date = s.entry_date) AS n_customers,
  (SELECT count(*) FROM silver_products t WHERE t.mobile_number = s.mobile_number AND t.entry_date = s.entry_date) AS n_products,
  (SELECT count(*) FROM silver_bills t WHERE t.mobile_number = s.mobile_number AND t.entry_date = s.entry_date
     AND t.customer_id IS NULL) AS n_null_customer_ids
FROM snaps s
