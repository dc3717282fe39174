-- Runs of two or more consecutive late legs of one aircraft on one day.
WITH legs AS (
    SELECT *, TRY_CAST(scheduled_departure AS INTEGER) AS clock
    FROM flights
    WHERE cancelled = 0 AND tail_number IS NOT NULL
        AND regexp_full_match(scheduled_departure, '[0-9]{1,4}')
    QUALIFY record_id = min(record_id) OVER (PARTITION BY tail_number, year, month, day, clock)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tail_number, year, month, day ORDER BY clock) AS leg
    FROM legs
), late AS (
    SELECT
        *,
        leg - row_number() OVER (PARTITION BY tail_number, year, month, day ORDER BY clock) AS chain
    FROM numbered
    WHERE arrival_delay > 15
)
SELECT
    arg_min(record_id, leg) AS first_record_id,
    tail_number, year, month, day,
    arg_min(origin_airport, leg) AS first_origin,
    count(*)::INTEGER AS legs,
    sum(arrival_delay) AS total_arrival_delay,
    coalesce(sum(late_aircraft_delay), 0) AS total_late_aircraft_delay
FROM late
GROUP BY tail_number, year, month, day, chain
HAVING count(*) >= 2
