-- Departures, delays and the weather share per origin.
SELECT
    origin_airport,
    count(*) AS total_departures,
    count(*) FILTER (departure_delay > 0) AS total_delayed,
    count(*) FILTER (cancelled = 1) AS total_cancelled,
    avg(departure_delay) FILTER (coalesce(cancelled, 0) <> 1) AS avg_departure_delay,
    coalesce(100 * sum(weather_delay) / sum(departure_delay) FILTER (departure_delay > 0), 0)
        AS pct_weather_delay
FROM flights
GROUP BY origin_airport
