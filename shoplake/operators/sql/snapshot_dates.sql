-- Each tenant's distinct backup dates found in bronze paths, ranked, with the files naming them.
WITH p AS (SELECT file_path, regexp_extract(file_path, '^bronze/raw/mobile_number=([^/]*)/', 1) AS tenant,
                  unnest(string_split(regexp_extract(file_path, '^bronze/raw/mobile_number=[^/]*/(.+)$', 1), '/')) AS part
           FROM bronze_files WHERE regexp_matches(file_path, '^bronze/raw/mobile_number=[^/]*/.+')),
d AS (SELECT file_path, tenant, TRY_CAST(try_strptime(substr(part, 12), '%Y-%m-%d') AS DATE) AS entry_date FROM p
      WHERE starts_with(part, 'entry_date=') AND regexp_full_match(substr(part, 12), '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
g AS (SELECT tenant, entry_date, count(DISTINCT file_path) AS n_files FROM d WHERE entry_date IS NOT NULL GROUP BY 1, 2)
SELECT tenant, entry_date, row_number() OVER (PARTITION BY tenant ORDER BY entry_date)::INTEGER AS rank, n_files FROM g
