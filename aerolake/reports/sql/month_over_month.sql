-- Flights per month of the year, and their change from the row before.
WITH months AS (
    SELECT month, count(*) AS total_vuelos, lag(count(*)) OVER (ORDER BY month)
        AS vuelos_mes_anterior
    FROM flights
    GROUP BY month
)
SELECT
    *,
    total_vuelos - vuelos_mes_anterior AS variacion_absoluta,
    sign(variacion_absoluta)
        * ((20000 * abs(variacion_absoluta) + vuelos_mes_anterior) // (2 * vuelos_mes_anterior))
        / 100 AS variacion_pct,
    CASE WHEN month BETWEEN 1 AND 12 THEN
        ['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic'][month]
    END AS mes_nombre
FROM months
ORDER BY month
