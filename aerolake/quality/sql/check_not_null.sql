-- The missing values in each key column, for tables that have rows.
WITH cells AS (
    SELECT 'flights_raw' AS table_name, column_name, cell
    FROM flights_raw UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        year, month, day, airline, origin_airport, destination_airport, cancelled
    ))
    UNION ALL
    SELECT 'late_flights' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM late_flights)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        year, month, day, airline, origin_airport, destination_airport, cancelled
    ))
    UNION ALL
    SELECT 'airlines' AS table_name, column_name, cell
    FROM airlines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        iata_code, airline
    ))
    UNION ALL
    SELECT 'airports' AS table_name, column_name, cell
    FROM airports UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        iata_code, airport
    ))
)
SELECT
    table_name, column_name,
    count(*) AS row_count,
    count(*) FILTER (cell IS NULL OR cell IN ('', 'NA', 'N/A', 'NaN', 'NULL')) AS violations,
    violations = 0 AS passed
FROM cells
GROUP BY table_name, column_name
