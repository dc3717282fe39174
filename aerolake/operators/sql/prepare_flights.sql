-- Raw records that have their keys, with narrow types, defaults, flags and masked delays.
WITH cells AS (
    SELECT
        record_id, name,
        CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN cell END AS text,
        CASE WHEN (regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(cell AS DOUBLE))) THEN TRY_CAST(cell AS DOUBLE) END AS number,
        CASE WHEN number = floor(number) THEN TRY_CAST(number AS INTEGER) END AS whole
    FROM flights_raw UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE record_id)))
), records AS (
    SELECT
        record_id,
        map_from_entries(list((name, text))) AS texts,
        map_from_entries(list((name, number))) AS numbers,
        map_from_entries(list((name, whole))) AS wholes
    FROM cells
    GROUP BY record_id
), typed AS (
    SELECT
        record_id,
        TRY_CAST(wholes['year'] AS SMALLINT) AS year,
        TRY_CAST(wholes['month'] AS TINYINT) AS month,
        TRY_CAST(wholes['day'] AS TINYINT) AS day,
        texts['airline'] AS airline,
        texts['origin_airport'] AS origin_airport,
        coalesce(TRY_CAST(wholes['cancelled'] AS TINYINT), 0::TINYINT) AS cancelled,
        numbers['departure_delay'] AS departure_delay,
        numbers['arrival_delay'] AS arrival_delay,
        coalesce(numbers['weather_delay'], 0) AS weather_delay
    FROM records
    WHERE record_id NOT IN (
        SELECT record_id FROM cells
        WHERE text IS NULL
            AND name IN ('year', 'month', 'day', 'airline', 'origin_airport', 'cancelled')
    )
)
SELECT
    *,
    if(departure_delay > 0, 1, 0) AS is_delayed,
    if(cancelled = 1, 1, 0) AS is_cancelled,
    if(arrival_delay <= 15, 1, 0) AS is_on_time,
    if(cancelled = 1, NULL, departure_delay) AS flown_departure_delay,
    if(cancelled = 1, NULL, arrival_delay) AS flown_arrival_delay,
    if(departure_delay > 0, departure_delay, 0) AS positive_departure_delay
FROM typed
