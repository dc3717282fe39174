-- The first five departures from LAX on 1 January 2015, by clock time.
SELECT
    flight_number, airline, destination_airport, scheduled_departure,
    row_number() OVER (
        ORDER BY CASE WHEN regexp_full_match(scheduled_departure, '[0-9]{1,4}')
            THEN scheduled_departure::INTEGER END NULLS LAST, record_id
    )::INTEGER AS rn
FROM flights
WHERE (origin_airport, year, month, day, cancelled) = ('LAX', 2015, 1, 1, 0)
ORDER BY rn
LIMIT 5
