-- The raw records that break a record rule, with a flag for each rule.
WITH cells AS (
    SELECT
        record_id, name,
        CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN cell END AS text,
        CASE WHEN (regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(cell AS DOUBLE))) THEN TRY_CAST(cell AS DOUBLE) END AS number,
        CASE WHEN number = floor(number) THEN TRY_CAST(number AS INTEGER) END AS whole
    FROM flights_raw UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE record_id)))
), flagged AS (
    SELECT
        record_id,
        bool_or(text IS NULL AND name IN (
            'year', 'month', 'day', 'airline', 'origin_airport', 'destination_airport', 'cancelled'
        )) AS null_key,
        bool_or(name IN ('year', 'month', 'day') AND text IS NOT NULL AND number IS NULL)
            AS bad_type,
        bool_or(text IS NOT NULL AND (
            (name = 'airline' AND text NOT IN (SELECT iata_code FROM airlines))
            OR (name LIKE '%airport' AND text NOT IN (SELECT iata_code FROM airports))
        )) AS unknown_code,
        bool_or(length(text) > CASE
            WHEN name = 'cancellation_reason' THEN 5
            WHEN name IN (
                'airline', 'flight_number', 'tail_number', 'origin_airport', 'destination_airport',
                'scheduled_departure', 'scheduled_arrival'
            ) THEN 10
        END) IS TRUE AS too_long
    FROM cells
    GROUP BY record_id
)
FROM flagged WHERE null_key OR bad_type OR unknown_code OR too_long
