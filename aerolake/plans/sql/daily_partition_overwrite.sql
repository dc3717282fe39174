-- The daily table rebuilt in full, with the months that accepted late flights touch marked.
WITH accepted AS (
    FROM late_flights
    WHERE COLUMNS(['year', 'month', 'day', 'airline', 'origin_airport', 'cancelled']) IS NOT NULL
)
SELECT
    year, month, day,
    count(*) AS total_flights,
    count(*) FILTER (departure_delay > 0) AS total_delayed,
    count(*) FILTER (cancelled = 1) AS total_cancelled,
    avg(departure_delay) FILTER (cancelled <> 1) AS avg_departure_delay,
    avg(arrival_delay) FILTER (cancelled <> 1) AS avg_arrival_delay,
    month IN (SELECT month FROM accepted) AS refreshed
FROM (FROM flights UNION ALL BY NAME FROM accepted)
GROUP BY year, month, day
