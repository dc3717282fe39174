-- The flights with two or more records, and how many different versions those are.
SELECT
    year, month, day, airline, flight_number, origin_airport, scheduled_departure,
    count(*) AS copies,
    count(DISTINCT content) AS versions,
    min(record_id) AS first_record_id,
    max(record_id) AS last_record_id
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE record_id)) AS content FROM flights)
GROUP BY ALL
HAVING count(*) > 1
