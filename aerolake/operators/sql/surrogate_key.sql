-- Every flight, numbered without gaps in load order.
SELECT
    row_number() OVER (ORDER BY record_id) AS id,
    record_id, year, month, day, airline, flight_number, origin_airport, destination_airport
FROM flights
