-- The three Silver tables, stacked.
WITH daily AS (
    SELECT
        year, month, day,
        count(*) AS total_flights,
        count(*) FILTER (departure_delay > 0) AS total_delayed,
        count(*) FILTER (cancelled = 1) AS total_cancelled,
        avg(departure_delay) FILTER (cancelled <> 1) AS avg_departure_delay,
        avg(arrival_delay) FILTER (cancelled <> 1) AS avg_arrival_delay
    FROM flights
    GROUP BY year, month, day
), monthly AS (
    SELECT
        month, airline,
        count(*) AS total_flights,
        count(*) FILTER (departure_delay > 0) AS total_delayed,
        count(*) FILTER (cancelled = 1) AS total_cancelled,
        avg(arrival_delay) AS avg_arrival_delay,
        100 * count(*) FILTER (arrival_delay <= 15) / count(*) AS on_time_pct
    FROM flights
    GROUP BY month, airline
), by_airport AS (
    SELECT
        origin_airport,
        count(*) AS total_flights,
        count(*) FILTER (departure_delay > 0) AS total_delayed,
        count(*) FILTER (cancelled = 1) AS total_cancelled,
        avg(departure_delay) FILTER (coalesce(cancelled, 0) <> 1) AS avg_departure_delay,
        coalesce(100 * sum(weather_delay) / sum(departure_delay) FILTER (departure_delay > 0), 0)
            AS pct_weather_delay
    FROM flights
    GROUP BY origin_airport
)
SELECT
    table_name, year, month, day, airline, origin_airport, total_flights, total_delayed,
    total_cancelled, avg_departure_delay, avg_arrival_delay, on_time_pct, pct_weather_delay
FROM (
    SELECT 'flights_daily' AS table_name, * FROM daily
    UNION ALL BY NAME SELECT 'flights_monthly' AS table_name, * FROM monthly
    UNION ALL BY NAME SELECT 'flights_by_airport' AS table_name, * FROM by_airport
)
