-- Flights per route and calendar month, and their change from the route's row before.
WITH months AS (
    SELECT
        origin_airport, destination_airport, year, month,
        count(*) AS total_vuelos,
        lag(count(*)) OVER history AS vuelos_mes_anterior,
        12 * (year - lag(year) OVER history) + month - lag(month) OVER history AS months_since
    FROM flights
    WHERE month BETWEEN 1 AND 12
    GROUP BY origin_airport, destination_airport, year, month
    WINDOW history AS (PARTITION BY origin_airport, destination_airport ORDER BY year, month)
)
SELECT
    *,
    total_vuelos - vuelos_mes_anterior AS variacion_absoluta,
    sign(variacion_absoluta)
        * ((20000 * abs(variacion_absoluta) + vuelos_mes_anterior) // (2 * vuelos_mes_anterior))
        / 100 AS variacion_pct
FROM months
