-- The routes with at least 0.15% of all flights.
SELECT
    origin_airport, destination_airport,
    count(*) AS estimated_flights,
    (SELECT count(*) FROM flights) AS total_flights
FROM flights
GROUP BY origin_airport, destination_airport
HAVING count(*) >= 0.0015::DOUBLE * (SELECT count(*) FROM flights)
