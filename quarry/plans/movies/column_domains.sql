SELECT 'name' AS column_name, name AS value, count(*) AS films FROM films GROUP BY name
UNION ALL
SELECT 'rating' AS column_name, rating AS value, count(*) AS films FROM films GROUP BY rating
UNION ALL
SELECT 'genre' AS column_name, genre AS value, count(*) AS films FROM films GROUP BY genre
UNION ALL
SELECT 'released' AS column_name, released AS value, count(*) AS films FROM films GROUP BY released
UNION ALL
SELECT 'director' AS column_name, director AS value, count(*) AS films FROM films GROUP BY director
UNION ALL
SELECT 'writer' AS column_name, writer AS value, count(*) AS films FROM films GROUP BY writer
UNION ALL
SELECT 'star' AS column_name, star AS value, count(*) AS films FROM films GROUP BY star
UNION ALL
SELECT 'country' AS column_name, country AS value, count(*) AS films FROM films GROUP BY country
UNION ALL
SELECT 'company' AS column_name, company AS value, count(*) AS films FROM films GROUP BY company
