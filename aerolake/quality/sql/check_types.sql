-- The cells of each numeric column, sorted into valid, missing, not numeric and not whole.
WITH cells AS (
    SELECT
        record_id, name,
        CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN cell END AS text,
        CASE WHEN (regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(cell AS DOUBLE))) THEN TRY_CAST(cell AS DOUBLE) END AS number,
        CASE WHEN number = floor(number) THEN TRY_CAST(number AS INTEGER) END AS whole
    FROM flights_raw UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE record_id)))
), classified AS (
    SELECT
        record_id, name,
        CASE
            WHEN text IS NULL THEN 'missing'
            WHEN number IS NULL THEN 'not_numeric'
            WHEN whole IS NULL AND name IN ('year', 'month', 'day', 'day_of_week', 'cancelled')
                THEN 'not_integer'
            ELSE 'valid'
        END AS verdict
    FROM cells
    WHERE name NOT IN (
        'airline', 'flight_number', 'tail_number', 'origin_airport', 'destination_airport',
        'scheduled_departure', 'scheduled_arrival', 'cancellation_reason', 'diverted'
    )
)
SELECT
    name AS column_name,
    count(*) FILTER (verdict = 'valid') AS valid_cells,
    count(*) FILTER (verdict = 'missing') AS missing_cells,
    count(*) FILTER (verdict = 'not_numeric') AS not_numeric,
    count(*) FILTER (verdict = 'not_integer') AS not_integer,
    min(record_id) FILTER (verdict LIKE 'not%') AS first_bad_record_id
FROM classified
GROUP BY name
