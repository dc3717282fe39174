-- Null, repeated and conflicting keys, for tables that have rows.
WITH keys (table_name, key_column, is_null, copies, versions) AS (
    SELECT 'flights', 'record_id', record_id IS NULL, count(*), count(DISTINCT whole_row)
    FROM flights AS whole_row GROUP BY record_id
    UNION ALL
    SELECT 'late_flights', 'record_id', record_id IS NULL, count(*), count(DISTINCT whole_row)
    FROM late_flights AS whole_row GROUP BY record_id
    UNION ALL
    SELECT 'airlines', 'iata_code', iata_code IS NULL, count(*), count(DISTINCT whole_row)
    FROM airlines AS whole_row GROUP BY iata_code
    UNION ALL
    SELECT 'airports', 'iata_code', iata_code IS NULL, count(*), count(DISTINCT whole_row)
    FROM airports AS whole_row GROUP BY iata_code
)
SELECT
    table_name, key_column,
    sum(copies)::BIGINT AS row_count,
    sum(if(is_null, copies, 0))::BIGINT AS null_keys,
    count(*) FILTER (NOT is_null AND copies > 1) AS repeated_keys,
    sum(if(is_null, 0, copies - 1))::BIGINT AS surplus_rows,
    count(*) FILTER (NOT is_null AND versions > 1) AS conflicting_keys,
    null_keys = 0 AND repeated_keys = 0 AS passed
FROM keys
GROUP BY table_name, key_column
