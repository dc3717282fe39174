-- The monthly table as one pass over the main load and all late batches gives it.
SELECT
    month, airline,
    count(*) AS total_flights,
    count(*) FILTER (departure_delay > 0) AS total_delayed,
    count(*) FILTER (cancelled = 1) AS total_cancelled,
    avg(arrival_delay) AS avg_arrival_delay,
    100 * count(*) FILTER (arrival_delay <= 15) / count(*) AS on_time_pct
FROM (FROM flights UNION ALL BY NAME FROM late_flights)
GROUP BY month, airline
