-- The fewest legs between the airports of each airline's network.
WITH RECURSIVE links AS (
    SELECT DISTINCT airline, origin_airport AS here, destination_airport AS there
    FROM flights
    WHERE cancelled <> 1
), reached (airline, origin_airport, destination_airport, min_legs)
USING KEY (airline, origin_airport, destination_airport) AS (
    SELECT airline, here, there, 1 FROM links
    UNION ALL
    SELECT DISTINCT reached.airline, reached.origin_airport, there, reached.min_legs + 1
    FROM reached
    JOIN links ON links.airline = reached.airline AND here = reached.destination_airport
    ANTI JOIN recurring.reached AS known
        ON known.airline = reached.airline
        AND known.origin_airport = reached.origin_airport
        AND known.destination_airport = there
)
SELECT * FROM reached WHERE origin_airport <> destination_airport
