WITH judged AS (
    SELECT
        airline,
        record_id,
        year NOT BETWEEN 1 AND 9999
            OR TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NULL AS impossible_date,
        NOT coalesce(
            length(scheduled_departure) BETWEEN 1 AND 4
            AND regexp_full_match(lpad(scheduled_departure, 4, '0'), '([01][0-9]|2[0-3])[0-5][0-9]'),
            false
        ) AS bad_clock,
        cancelled NOT IN (0, 1) AS bad_flag,
        cancelled = 1 AND cancellation_reason IS NULL AS missing_reason,
        cancelled <> 1 AND cancellation_reason IS NOT NULL AS stray_reason,
        cancellation_reason NOT IN ('A', 'B', 'C', 'D') AS unknown_reason,
        cancelled = 1 AND arrival_delay IS NOT NULL AS cancelled_arrival,
        cancelled = 0 AND arrival_delay >= 15 AND (
            air_system_delay + security_delay + airline_delay + late_aircraft_delay + weather_delay
        ) IS NULL AS missing_causes
    FROM flights
)
SELECT
    airline,
    rule,
    count(*) AS total_flights,
    count(*) FILTER (broken) AS violations,
    min(record_id) FILTER (broken) AS first_record_id
FROM judged UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (airline, record_id))))
GROUP BY airline, rule
