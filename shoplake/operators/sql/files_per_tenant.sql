-- Every file under a tenant folder of bronze/raw, counted per tenant.
SELECT regexp_extract(file_path, '^bronze/raw/mobile_number=([^/]*)/', 1) AS tenant, count(*) AS n_files
FROM bronze_files WHERE regexp_matches(file_path, '^bronze/raw/mobile_number=[^/]*/.+') GROUP BY 1
