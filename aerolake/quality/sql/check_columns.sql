-- Each name that is in a file's header or required of it, with its place and status.
WITH expected (file_name, keys, others) AS (
    VALUES
        ('flights.csv',
            ['year', 'month', 'day', 'airline', 'origin_airport', 'destination_airport'], []),
        ('airlines.csv', ['iata_code', 'airline'], []),
        ('airports.csv', ['iata_code', 'airport'], ['city', 'state', 'country'])
), headers AS (
    SELECT
        file_id,
        list_transform(
            regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
        ) AS names
    FROM source_files
), header_names AS (
    SELECT file_id, lower(trim(name, ' ')) AS name, min(place) AS place, count(*) AS times
    FROM (SELECT file_id, unnest(names) AS name,
        generate_subscripts(names, 1) AS place FROM headers)
    GROUP BY ALL
), required AS (
    SELECT file_id, unnest(keys || others) AS name, true AS is_required
    FROM source_files JOIN expected USING (file_name)
)
SELECT
    folder, file_name, name AS column_name, place::INTEGER AS position,
    CASE
        WHEN place IS NULL THEN 'missing'
        WHEN times > 1 THEN 'repeated'
        WHEN is_required THEN 'required'
        ELSE 'extra'
    END AS status
FROM header_names FULL JOIN required USING (file_id, name)
JOIN source_files USING (file_id)
JOIN expected USING (file_name)
WHERE header_line IS NOT NULL
