-- Summary statistics of the model's columns, over the flights that arrived, if there are any.
SELECT
    column_name,
    count(value) AS n_values,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max
FROM (FROM flights WHERE cancelled = 0 AND arrival_delay IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    arrival_delay, departure_delay, distance,
    air_system_delay, airline_delay, weather_delay, late_aircraft_delay, security_delay
))
GROUP BY column_name
