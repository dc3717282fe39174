-- A gap-free monthly series for every route, split into training and test months.
WITH counts AS (
    SELECT
        concat(origin_airport, ' -> ', destination_airport) AS unique_id,
        make_date(year, month, 1) AS ds,
        count(*)::DOUBLE AS flown
    FROM flights
    WHERE month BETWEEN 1 AND 12
    GROUP BY ALL
), calendar AS (
    SELECT
        unique_id,
        unnest(generate_series(min(ds), (SELECT max(ds) FROM counts), INTERVAL 1 MONTH))::DATE AS ds
    FROM counts
    GROUP BY unique_id
)
SELECT
    unique_id, ds,
    coalesce(flown, 0) AS y,
    flown IS NULL AS is_gap,
    if(ds <= DATE '2015-09-01', 'train', 'test') AS split
FROM calendar LEFT JOIN counts USING (unique_id, ds)
