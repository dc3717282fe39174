-- The ten busiest directed routes.
WITH routes AS (
    SELECT origin_airport, destination_airport, count(*) AS flown FROM flights GROUP BY ALL
)
SELECT * EXCLUDE (flown), concat(origin_airport, ' -> ', destination_airport) AS ruta, flown
    AS total_vuelos
FROM routes
ORDER BY flown DESC, origin_airport, destination_airport
LIMIT 10
