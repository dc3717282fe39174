WITH ends AS (
    SELECT airline, flight_number, side, code, code IN (SELECT iata_code FROM airports) AS listed
    FROM (
        SELECT airline, flight_number, 'origin' AS side, origin_airport AS code FROM flights
        UNION ALL
        SELECT airline, flight_number, 'destination', destination_airport FROM flights
    )
), usual AS (
    SELECT airline, flight_number, side, code AS airport
    FROM ends
    WHERE listed
    GROUP BY airline, flight_number, side, code
    QUALIFY row_number() OVER (
        PARTITION BY airline, flight_number, side ORDER BY count(*) DESC, code
    ) = 1
), meanings AS (
    SELECT code, airport, 'repaired' AS status
    FROM ends JOIN usual USING (airline, flight_number, side)
    WHERE NOT listed
    GROUP BY code, airport
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY code)
    UNION
    SELECT iata_code, iata_code, 'listed' FROM airports
)
SELECT
    record_id,
    coalesce(origin.airport, origin_airport) AS origin_airport,
    coalesce(origin.status, 'unknown') AS origin_status,
    coalesce(destination.airport, destination_airport) AS destination_airport,
    coalesce(destination.status, 'unknown') AS destination_status
FROM flights
LEFT JOIN meanings origin ON origin.code = origin_airport
LEFT JOIN meanings destination ON destination.code = destination_airport
