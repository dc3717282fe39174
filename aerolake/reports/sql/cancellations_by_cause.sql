-- The flights that give each cancellation reason.
SELECT
    cancellation_reason,
    MAP {'A': 'Carrier', 'B': 'Weather', 'C': 'NAS', 'D': 'Security'}[cancellation_reason] AS causa,
    count(cancellation_reason) AS total_cancelados
FROM flights
GROUP BY cancellation_reason
HAVING total_cancelados > 0
ORDER BY total_cancelados DESC, cancellation_reason
