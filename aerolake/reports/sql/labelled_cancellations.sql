-- Every cancelled flight, with readable labels.
SELECT
    record_id,
    try(make_date(year, month, day)) AS flight_date,
    CASE WHEN month BETWEEN 1 AND 12 THEN
        ['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic'][month]
    END AS mes_nombre,
    airline, flight_number,
    concat(origin_airport, ' -> ', destination_airport) AS ruta,
    MAP {'A': 'Carrier', 'B': 'Weather', 'C': 'NAS', 'D': 'Security'}[cancellation_reason] AS causa
FROM flights
WHERE cancelled = 1
