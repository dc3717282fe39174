-- The ten origins with the most minutes of weather delay, halves rounded to even.
SELECT origin_airport, round_even(sum(weather_delay), 0) AS total_weather_delay_min
FROM flights
GROUP BY origin_airport
HAVING count(weather_delay) > 0
ORDER BY total_weather_delay_min DESC, origin_airport
LIMIT 10
