-- The first five departures of every airport and day, by clock time.
SELECT
    year, month, day, origin_airport,
    row_number() OVER (
        PARTITION BY year, month, day, origin_airport
        ORDER BY CASE WHEN regexp_full_match(scheduled_departure, '[0-9]{1,4}')
            THEN scheduled_departure::INTEGER END NULLS LAST, record_id
    )::INTEGER AS rn,
    record_id, flight_number, airline, destination_airport, scheduled_departure, departure_delay
FROM flights
WHERE cancelled = 0
QUALIFY rn <= 5
