-- Delay minutes by cause, per origin state and airline name.
WITH operated AS (
    SELECT flights.*, origin.state AS origin_state, airlines.airline AS airline_name
    FROM flights
    LEFT JOIN airlines ON airlines.iata_code = flights.airline
    LEFT JOIN airports AS origin ON origin.iata_code = origin_airport
    LEFT JOIN airports AS destination ON destination.iata_code = destination_airport
    WHERE cancelled = 0
), per_cause AS (
    SELECT
        origin_state, airline_name, cause,
        count(*) FILTER (delay > 0) AS flights_hit,
        coalesce(sum(delay), 0) AS minutes
    FROM operated UNPIVOT INCLUDE NULLS (delay FOR cause IN (
        air_system_delay, airline_delay, weather_delay, late_aircraft_delay, security_delay
    ))
    GROUP BY origin_state, airline_name, cause
)
SELECT
    *,
    100 * minutes / nullif(sum(minutes) OVER (PARTITION BY origin_state, airline_name), 0)
        AS share_pct
FROM per_cause
