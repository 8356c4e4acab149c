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
),
feat AS (
  SELECT *,
         CAST(start_time AS DATE) AS date, strftime(start_time, '%m') AS month, strftime(start_time, '%d') AS day,
         strftime(start_time, '%A') AS day_of_week, CAST(2019 - birthyear AS INTEGER) AS age,
         CASE WHEN strftime(start_time, '%m') IN ('12', '01', '02') THEN 'winter'
              WHEN strftime(start_time, '%m') IN ('03', '04', '05') THEN 'spring'
              WHEN strftime(start_time, '%m') IN ('06', '07', '08') THEN 'summer'
              WHEN strftime(start_time, '%m') IN ('09', '10', '11') THEN 'fall' END AS season,
         CAST(from_station_id = to_station_id AS INTEGER) AS round_trip,
         strftime(start_time, '%H:%M:%S') AS time,
         CASE WHEN strftime(start_time, '%H:%M:%S') <= '06:00:00' THEN 'early morning' WHEN strftime(start_time, '%H:%M:%S') <= '12:00:00' THEN 'morning'
              WHEN strftime(start_time, '%H:%M:%S') <= '18:00:00' THEN 'afternoon' WHEN strftime(start_time, '%H:%M:%S') <= '23:59:59' THEN 'evening' END AS time_of_day,
         CASE WHEN strftime(start_time, '%A') IN ('Saturday', 'Sunday') THEN 'weekend' ELSE 'weekday' END AS time_of_week
  FROM clean
),
m_day_of_week AS (
  SELECT usertype, day_of_week AS v FROM (
    SELECT usertype, day_of_week, row_number() OVER (PARTITION BY usertype ORDER BY count(*) DESC, day_of_week ASC) AS rn
    FROM feat WHERE day_of_week IS NOT NULL GROUP BY usertype, day_of_week) WHERE rn = 1
),
m_age AS (
  SELECT usertype, age AS v FROM (
    SELECT usertype, age, row_number() OVER (PARTITION BY usertype ORDER BY count(*) DESC, age ASC) AS rn
    FROM feat WHERE age IS NOT NULL GROUP BY usertype, age) WHERE rn = 1
),
m_month AS (
  SELECT usertype, month AS v FROM (
    SELECT usertype, month, row_number() OVER (PARTITION BY usertype ORDER BY count(*) DESC, month ASC) AS rn
    FROM feat WHERE month IS NOT NULL GROUP BY usertype, month) WHERE rn = 1
),
m_season AS (
  SELECT usertype, season AS v FROM (
    SELECT usertype, season, row_number() OVER (PARTITION BY usertype ORDER BY count(*) DESC, season ASC) AS rn
    FROM feat WHERE season IS NOT NULL GROUP BY usertype, season) WHERE rn = 1
),
m_time_of_day AS (
  SELECT usertype, time_of_day AS v FROM (
    SELECT usertype, time_of_day, row_number() OVER (PARTITION BY usertype ORDER BY count(*) DESC, time_of_day ASC) AS rn
    FROM feat WHERE time_of_day IS NOT NULL GROUP BY usertype, time_of_day) WHERE rn = 1
),
m_time_of_week AS (
  SELECT usertype, time_of_week AS v FROM (
    SELECT usertype, time_of_week, row_number() OVER (PARTITION BY usertype ORDER BY count(*) DESC, time_of_week ASC) AS rn
    FROM feat WHERE time_of_week IS NOT NULL GROUP BY usertype, time_of_week) WHERE rn = 1
)
SELECT s.usertype, s.number_of_rides, s.average_ride_length, s.median_ride_length, m_day_of_week.v AS most_popular_day,
       s.average_age, s.median_age, CAST(m_age.v AS INTEGER) AS mode_age, m_month.v AS most_popular_month,
       m_season.v AS most_popular_season, m_time_of_day.v AS most_popular_time_of_day,
       m_time_of_week.v AS most_popular_time_of_week
FROM (SELECT usertype, count(*) AS number_of_rides, avg(trip_duration) AS average_ride_length,
             CAST(quantile_cont(trip_duration, 0.5) AS DOUBLE) AS median_ride_length, avg(age) AS average_age,
             CAST(quantile_cont(age, 0.5) AS DOUBLE) AS median_age
      FROM feat GROUP BY usertype) s
LEFT JOIN m_day_of_week USING (usertype) LEFT JOIN m_age USING (usertype) LEFT JOIN m_month USING (usertype)
LEFT JOIN m_season USING (usertype) LEFT JOIN m_time_of_day USING (usertype) LEFT JOIN m_time_of_week USING (usertype)
