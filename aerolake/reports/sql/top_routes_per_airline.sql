-- Each airline's ten busiest routes of each year.
SELECT
    year, airline,
    row_number() OVER (
        PARTITION BY year, airline ORDER BY count(*) DESC, origin_airport, destination_airport
    )::INTEGER AS rn,
    origin_airport, destination_airport,
    count(*) AS total_vuelos,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY year, airline) AS share_pct,
    100 * count(*) FILTER (arrival_delay <= 15) / count(*) AS on_time_pct
FROM flights
GROUP BY year, airline, origin_airport, destination_airport
QUALIFY rn <= 10
