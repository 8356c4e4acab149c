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
SELECT count(*) AS raw_rides, count(*) - count(DISTINCT trip_id) AS repeated_ids,
       count(*) FILTER (WHERE (trip_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND bikeid IS NOT NULL AND tripduration IS NOT NULL AND NOT isnan(tripduration) AND from_station_id IS NOT NULL AND from_station_name IS NOT NULL AND to_station_id IS NOT NULL AND to_station_name IS NOT NULL AND usertype IS NOT NULL AND gender IS NOT NULL AND birthyear IS NOT NULL)) AS complete_rides,
       count(*) FILTER (WHERE (trip_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND bikeid IS NOT NULL AND tripduration IS NOT NULL AND NOT isnan(tripduration) AND from_station_id IS NOT NULL AND from_station_name IS NOT NULL AND to_station_id IS NOT NULL AND to_station_name IS NOT NULL AND usertype IS NOT NULL AND gender IS NOT NULL AND birthyear IS NOT NULL) AND birthyear < 1910) AS births_before_1910,
       count(*) FILTER (WHERE (trip_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND bikeid IS NOT NULL AND tripduration IS NOT NULL AND NOT isnan(tripduration) AND from_station_id IS NOT NULL AND from_station_name IS NOT NULL AND to_station_id IS NOT NULL AND to_station_name IS NOT NULL AND usertype IS NOT NULL AND gender IS NOT NULL AND birthyear IS NOT NULL) AND birthyear >= 1910) AS checked_rides,
       count(*) FILTER (WHERE (trip_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND bikeid IS NOT NULL AND tripduration IS NOT NULL AND NOT isnan(tripduration) AND from_station_id IS NOT NULL AND from_station_name IS NOT NULL AND to_station_id IS NOT NULL AND to_station_name IS NOT NULL AND usertype IS NOT NULL AND gender IS NOT NULL AND birthyear IS NOT NULL) AND birthyear >= 1910 AND tripduration = CAST(CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS BIGINT) AS DOUBLE)) AS matching_durations
FROM merged
