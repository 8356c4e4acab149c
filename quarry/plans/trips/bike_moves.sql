WITH rides AS (
  SELECT trip_id, bikeid, start_time, from_station_id, to_station_id FROM bike_trips
  UNION
  SELECT rental_id, rental_bike_id, local_start_time, rental_start_station_id, rental_end_station_id FROM bike_trips_q2
),
linked AS (
  SELECT from_station_id AS brought_to,
         lag(to_station_id) OVER (PARTITION BY bikeid ORDER BY start_time, trip_id) AS taken_from
  FROM rides
),
moved AS (SELECT * FROM linked WHERE taken_from <> brought_to),
ends AS (
  SELECT taken_from AS station_id, 1 AS taken, 0 AS brought FROM moved
  UNION ALL SELECT brought_to, 0, 1 FROM moved
)
SELECT station_id, CAST(sum(taken) AS BIGINT) AS bikes_taken, CAST(sum(brought) AS BIGINT) AS bikes_brought,
       CAST(sum(brought) - sum(taken) AS BIGINT) AS net_brought
FROM ends GROUP BY station_id
