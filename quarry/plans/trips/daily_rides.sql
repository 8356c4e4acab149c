WITH merged AS (
  SELECT trip_id, start_time, end_time, bikeid, TRY_CAST(replace(tripduration, ',', '') AS DOUBLE) AS tripduration,
         from_station_id, from_station_name, to_station_id, to_station_name, usertype, gender,
         CAST(birthyear AS INTEGER) AS birthyear
  FROM bike_trips
  UNION ALL
  SELECT rental_id, local_start_time, local_end_time, rental_bike_id,
         TRY_CAST(replace(duration_in_seconds_uncapped, ',', '') AS DOUBLE),
         rental_start_station_id, rental_start_station_name, rental_end_station_id, rental_end_station_name,
         user_type, member_gender, CAST(member_birthday_year AS INTEGER)
  FROM bike_trips_q2
),
clean AS (
  SELECT trip_id, start_time, end_time, CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS BIGINT) AS trip_duration, bikeid, from_station_id, from_station_name,
         to_station_id, to_station_name,
         CASE WHEN usertype = 'Subscriber' THEN 'Member' WHEN usertype = 'Customer' THEN 'Casual' ELSE usertype END AS usertype,
         gender, birthyear
  FROM merged WHERE (trip_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND bikeid IS NOT NULL AND tripduration IS NOT NULL AND NOT isnan(tripduration) AND from_station_id IS NOT NULL AND from_station_name IS NOT NULL AND to_station_id IS NOT NULL AND to_station_name IS NOT NULL AND usertype IS NOT NULL AND gender IS NOT NULL AND birthyear IS NOT NULL) AND birthyear >= 1910 AND CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS BIGINT) > 0
)
SELECT CAST(start_time AS DATE) AS date, usertype, count(*) AS rides,
       CAST(sum(trip_duration) AS BIGINT) AS total_seconds, sum(trip_duration) / count(*) AS mean_duration
FROM clean GROUP BY CAST(start_time AS DATE), usertype ORDER BY date, usertype
