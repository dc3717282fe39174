-- The five airlines with the highest share of cancellations, rounded in integer arithmetic.
WITH carriers (airline, airline_name) AS (SELECT iata_code, airline FROM airlines)
SELECT
    airline, airline_name,
    count(*) AS total_vuelos,
    sum(cancelled)::BIGINT AS total_cancelaciones,
    sign(total_cancelaciones)
        * ((20000 * abs(total_cancelaciones) + total_vuelos) // (2 * total_vuelos)) / 100
        AS pct_cancelados
FROM flights NATURAL JOIN carriers
GROUP BY airline, airline_name
ORDER BY pct_cancelados DESC, airline, airline_name
LIMIT 5
