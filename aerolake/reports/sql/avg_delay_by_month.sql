-- The mean delay of the flights that left late, per month, with halves rounded up.
SELECT
    month,
    floor((200 * sum(departure_delay) + count(*)) / (2 * count(*))) / 100 AS avg_departure_delay,
    CASE WHEN month BETWEEN 1 AND 12 THEN
        ['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic'][month]
    END AS mes_nombre
FROM flights
WHERE departure_delay > 0 AND cancelled = 0
GROUP BY month
ORDER BY month
