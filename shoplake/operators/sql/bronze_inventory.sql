-- Landed files that belong to a tenant snapshot, with tenant, date, file name and entity.
WITH p AS (SELECT file_path, size,
                  regexp_extract(file_path, '^bronze/raw/mobile_number=([^/]+)/entry_date=([^/]+)/([^/]+)$', 1) AS t,
                  regexp_extract(file_path, '^bronze/raw/mobile_number=([^/]+)/entry_date=([^/]+)/([^/]+)$', 2) AS d,
                  regexp_extract(file_path, '^bronze/raw/mobile_number=([^/]+)/entry_date=([^/]+)/([^/]+)$', 3) AS n
           FROM bronze_files)
SELECT file_path, t AS tenant, TRY_CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS entry_date, n AS file_name,
       CASE WHEN n IN ('bills.csv', 'bill_items.csv', 'categories.csv', 'customers.csv', 'shop_profile.csv', 'license.csv',
                       'messages.csv', 'news.csv', 'products.csv', 'receipt.csv', 'stock.csv', 'suppliers.csv',
                       'udhari_records.csv', 'user_sessions.csv') THEN substr(n, 1, length(n) - 4) END AS entity, size
FROM p WHERE t <> '' AND n <> '' AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
