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
)
SELECT * FROM merged
