SELECT CAST(1 AS INTEGER) AS position, 'name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE name IS NULL) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'rating' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE rating IS NULL) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'genre' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE genre IS NULL) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'year' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE year IS NULL) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'released' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE released IS NULL) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'score' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE (score IS NULL OR isnan(score))) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'votes' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE (votes IS NULL OR isnan(votes))) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'director' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE director IS NULL) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'writer' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE writer IS NULL) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'star' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE star IS NULL) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'country' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE country IS NULL) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'budget' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE (budget IS NULL OR isnan(budget))) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'gross' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE (gross IS NULL OR isnan(gross))) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'company' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE company IS NULL) AS missing, count(*) AS rows FROM films
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'runtime' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE (runtime IS NULL OR isnan(runtime))) AS missing, count(*) AS rows FROM films
