WITH late AS (
    SELECT DISTINCT *,
        year + month + day + cancelled IS NOT NULL
            AND airline || origin_airport || destination_airport IS NOT NULL AS accepted
    FROM late_flights
), bronze AS (
    FROM flights UNION ALL BY NAME FROM late WHERE accepted
), gold AS (
    SELECT bronze.*
    FROM bronze
    LEFT JOIN airlines ON airlines.iata_code = bronze.airline
    LEFT JOIN airports origin ON origin.iata_code = origin_airport
    LEFT JOIN airports destination ON destination.iata_code = destination_airport
), counted(table_name, month, stored_row, departure_delay, cancelled) AS (
    SELECT 'flights', month, NULL::VARCHAR, departure_delay, cancelled FROM bronze
    UNION ALL SELECT 'late_refused', month, NULL, departure_delay, cancelled FROM late WHERE NOT accepted
    UNION ALL SELECT 'vuelos_analitica', month, NULL, departure_delay, cancelled FROM gold
    UNION ALL SELECT 'flights_daily', month, year || '/' || day, departure_delay, cancelled FROM bronze
    UNION ALL SELECT 'flights_monthly', month, airline, departure_delay, cancelled FROM bronze
    UNION ALL SELECT 'flights_by_airport', NULL, origin_airport, departure_delay, cancelled FROM bronze
)
SELECT
    table_name,
    month,
    count(DISTINCT stored_row) + count(*) FILTER (stored_row IS NULL) AS row_count,
    count(*) AS total_flights,
    count(*) FILTER (departure_delay > 0) AS total_delayed,
    count(*) FILTER (cancelled = 1) AS total_cancelled
FROM counted
GROUP BY table_name, month
