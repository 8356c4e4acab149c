-- continues features.sql
, counted AS (
  SELECT from_station_id, day_of_week, time_of_day, count(*) AS casual_rides
  FROM feat WHERE usertype = 'Casual' GROUP BY ALL
)
SELECT * FROM counted
QUALIFY casual_rides = max(casual_rides) OVER (PARTITION BY from_station_id)
