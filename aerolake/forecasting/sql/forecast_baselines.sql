-- The errors of three simple forecasts of each route, on the last quarter of 2015.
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
        unnest(generate_series(min(ds), DATE '2015-12-01', INTERVAL 1 MONTH))::DATE AS ds
    FROM counts
    GROUP BY unique_id
), guesses AS (
    SELECT
        unique_id, ds, y,
        count(*) FILTER (ds <= DATE '2015-09-01') OVER series AS train_months,
        max(y) FILTER (ds = DATE '2015-09-01') OVER series AS "last",
        avg(y) FILTER (ds <= DATE '2015-09-01') OVER series AS mean,
        coalesce(lag(y, 12) OVER (PARTITION BY unique_id ORDER BY ds), "last") AS seasonal
    FROM (SELECT *, coalesce(flown, 0) AS y FROM calendar LEFT JOIN counts USING (unique_id, ds))
    WINDOW series AS (PARTITION BY unique_id)
), errors AS (
    SELECT unique_id, modelo, train_months::INTEGER AS train_months, avg(abs(y - guess)) AS mae
    FROM guesses UNPIVOT (guess FOR modelo IN ("last", mean, seasonal))
    WHERE ds > DATE '2015-09-01' AND train_months > 0
    GROUP BY ALL
), tied AS (
    SELECT *, mae <= min(mae) OVER (PARTITION BY unique_id) + 1e-9 AS ties FROM errors
)
SELECT * EXCLUDE (ties), modelo = min(modelo) FILTER (ties) OVER (PARTITION BY unique_id) AS is_best
FROM tied
