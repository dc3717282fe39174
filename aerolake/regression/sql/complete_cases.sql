-- The operated flights that have the target and all features.
SELECT
    record_id, arrival_delay, departure_delay, distance,
    air_system_delay, airline_delay, weather_delay, late_aircraft_delay, security_delay
FROM flights
WHERE cancelled = 0 AND COLUMNS('_delay$|^distance$') IS NOT NULL
