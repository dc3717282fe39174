-- Volume and punctuality per month of the year and airline.
SELECT
    month, airline,
    count(*) AS total_flights,
    count(*) FILTER (departure_delay > 0) AS total_delayed,
    count(*) FILTER (cancelled = 1) AS total_cancelled,
    avg(arrival_delay) AS avg_arrival_delay,
    100 * count(*) FILTER (arrival_delay <= 15) / count(*) AS on_time_pct
FROM flights
GROUP BY month, airline
