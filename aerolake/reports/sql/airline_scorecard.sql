-- Volume, punctuality, cancellations and delays per year and listed airline.
WITH carriers (airline, airline_name) AS (
    SELECT iata_code, min(airline) FROM airlines GROUP BY iata_code
), figures AS (
    SELECT
        year, airline, airline_name,
        count(*) AS total_flights,
        100 * count(*) FILTER (arrival_delay <= 15) / count(*) AS on_time_pct,
        100 * count(*) FILTER (cancelled = 1) / count(*) AS cancelled_pct,
        avg(arrival_delay) AS avg_arrival_delay,
        max(arrival_delay) AS worst_arrival_delay
    FROM flights NATURAL JOIN carriers
    GROUP BY year, airline, airline_name
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY on_time_pct DESC)::INTEGER AS on_time_rank
FROM figures
