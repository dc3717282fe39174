-- The codes that flights use but the lists lack.
SELECT table_name, column_name, code, count(*) AS violations, min(record_id) AS first_record_id
FROM (
    SELECT 'flights' AS table_name, * FROM flights
    UNION ALL BY NAME SELECT 'late_flights' AS table_name, * FROM late_flights
) UNPIVOT (code FOR column_name IN (airline, origin_airport, destination_airport))
WHERE if(
    column_name = 'airline',
    code NOT IN (SELECT iata_code FROM airlines),
    code NOT IN (SELECT iata_code FROM airports)
)
GROUP BY table_name, column_name, code
