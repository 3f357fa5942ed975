-- Value parsers shared by the reference queries (DuckDB).
CREATE OR REPLACE MACRO ws_trim(x) AS regexp_replace(x, '^\s+|\s+$', '', 'g');
CREATE OR REPLACE MACRO money_txt(x) AS replace(regexp_replace(ws_trim(x), '^₹', ''), ',', '');
CREATE OR REPLACE MACRO money(x) AS CASE WHEN regexp_full_match(money_txt(x), '-?[0-9]+(\.[0-9]{1,2})?')
    THEN TRY_CAST(money_txt(x) AS DECIMAL(18,2)) END;
CREATE OR REPLACE MACRO day(x) AS coalesce(TRY_CAST(try_strptime(substr(ws_trim(x), 1, 10), '%Y-%m-%d') AS DATE),
    TRY_CAST(try_strptime(ws_trim(x), '%d/%m/%Y') AS DATE));
CREATE OR REPLACE MACRO qty(x) AS TRY_CAST(ws_trim(x) AS DOUBLE);
CREATE OR REPLACE MACRO whole(x) AS CASE WHEN regexp_full_match(ws_trim(x), '[+-]?[0-9]+') THEN TRY_CAST(ws_trim(x) AS BIGINT) END;
CREATE OR REPLACE MACRO norm(x) AS lower(ws_trim(x));
CREATE OR REPLACE MACRO is_sale(s) AS coalesce(norm(s) <> 'cancelled', true);
CREATE OR REPLACE MACRO ledger_sign(t) AS CASE WHEN norm(t) IN ('credit', 'naave') THEN 1
    WHEN norm(t) IN ('payment', 'jama') THEN -1 END;
