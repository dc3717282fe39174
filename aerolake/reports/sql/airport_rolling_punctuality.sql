-- Each airport's figures over the seven days that end on each of its dates.
WITH dated AS (
    SELECT *, try(make_date(year, month, day)) AS flight_date
    FROM flights WHERE flight_date IS NOT NULL
)
SELECT DISTINCT ON (origin_airport, flight_date)
    origin_airport, flight_date,
    count(*) OVER (PARTITION BY origin_airport, flight_date) AS total_flights,
    count(*) OVER week AS flights_7d,
    count(*) FILTER (cancelled = 1) OVER week AS cancelled_7d,
    100 * count(*) FILTER (arrival_delay <= 15) OVER week / count(*) OVER week AS on_time_pct_7d,
    avg(departure_delay) FILTER (cancelled <> 1) OVER week AS avg_departure_delay_7d
FROM dated
WINDOW week AS (PARTITION BY origin_airport ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING)
