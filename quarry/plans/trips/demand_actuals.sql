WITH rides AS (
  SELECT trip_id, from_station_id AS station_id, CAST(start_time AS DATE) AS date FROM bike_trips
  UNION SELECT rental_id, rental_start_station_id, CAST(local_start_time AS DATE) FROM bike_trips_q2
),
days AS (SELECT CAST(unnest(generate_series(DATE '2019-10-01', DATE '2019-12-31', INTERVAL 1 DAY)) AS DATE) AS date),
stations AS (SELECT DISTINCT station_id FROM rides WHERE date < DATE '2019-10-01')
SELECT station_id, date, count(trip_id) AS rides
FROM stations CROSS JOIN days LEFT JOIN rides USING (station_id, date)
GROUP BY station_id, date
