-- Each listed airline's flights with its longest arrival delay, ties kept.
WITH carriers (airline, airline_name) AS (SELECT iata_code, airline FROM airlines)
SELECT airline, airline_name, flight_number, origin_airport, destination_airport, arrival_delay
FROM flights NATURAL JOIN carriers
QUALIFY arrival_delay IS NOT DISTINCT FROM max(arrival_delay) OVER (PARTITION BY airline)
ORDER BY arrival_delay DESC NULLS FIRST
