-- One row per customer version with the snapshot dates it was valid from and to.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY mobile_number, entry_date, customer_id ORDER BY created_at DESC NULLS LAST,
             name DESC NULLS LAST, mobile DESC NULLS LAST, village DESC NULLS LAST, credit_limit DESC NULLS LAST) AS rn
           FROM silver_customers WHERE customer_id IS NOT NULL),
d AS (SELECT mobile_number, entry_date, row_number() OVER (PARTITION BY mobile_number ORDER BY entry_date) AS idx
      FROM (SELECT DISTINCT mobile_number, entry_date FROM silver_customers)),
v AS (SELECT r.mobile_number, r.customer_id, r.entry_date, d.idx, r.name, r.mobile, r.village, r.credit_limit
      FROM r JOIN d ON d.mobile_number = r.mobile_number AND d.entry_date = r.entry_date WHERE r.rn = 1),
s AS (SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                       OR (lag(name) OVER w, lag(mobile) OVER w, lag(village) OVER w, lag(credit_limit) OVER w)
                          IS DISTINCT FROM (name, mobile, village, credit_limit) THEN 1 ELSE 0 END AS start
      FROM v WINDOW w AS (PARTITION BY mobile_number, customer_id ORDER BY idx)),
g AS (SELECT *, sum(start) OVER (PARTITION BY mobile_number, customer_id ORDER BY idx) AS version FROM s),
ver AS (SELECT mobile_number, customer_id, version, min(entry_date) AS valid_from, max(idx) AS last_idx,
               any_value(name) AS name, any_value(mobile) AS mobile, any_value(village) AS village,
               any_value(credit_limit) AS credit_limit
        FROM g GROUP BY 1, 2, 3)
SELECT ver.mobile_number AS tenant, ver.customer_id, ver.valid_from, d.entry_date AS valid_to, ver.name, ver.mobile,
       ver.village, ver.credit_limit, d.entry_date IS NULL AS is_current
FROM ver LEFT JOIN d ON d.mobile_number = ver.mobile_number AND d.idx = ver.last_idx + 1
