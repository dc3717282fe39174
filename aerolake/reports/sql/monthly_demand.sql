-- Flights per month of the year.
SELECT month, count(*) AS total_vuelos FROM flights GROUP BY month
