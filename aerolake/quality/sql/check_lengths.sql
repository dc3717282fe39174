-- The longest text of each column, and how many exceed its width.
WITH cells AS (
    SELECT 'flights' AS table_name, column_name, cell
    FROM flights UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        airline, flight_number, tail_number, origin_airport, destination_airport,
        scheduled_departure, scheduled_arrival, cancellation_reason
    ))
    UNION ALL
    SELECT 'airlines' AS table_name, column_name, cell
    FROM airlines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        iata_code, airline
    ))
    UNION ALL
    SELECT 'airports' AS table_name, column_name, cell
    FROM airports UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        iata_code, airport, city, state, country
    ))
), limited AS (
    SELECT
        *,
        CASE
            WHEN column_name = 'cancellation_reason' THEN 5
            WHEN table_name = 'flights' OR column_name = 'iata_code' THEN 10
            WHEN column_name IN ('state', 'country') THEN 50
            WHEN column_name IN ('airline', 'city') THEN 100
            ELSE 200
        END AS width
    FROM cells
)
SELECT
    table_name, column_name, width,
    max(length(cell))::INTEGER AS max_length,
    count(*) FILTER (length(cell) > width) AS violations
FROM limited
GROUP BY table_name, column_name, width
