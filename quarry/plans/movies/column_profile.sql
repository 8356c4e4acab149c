WITH clean AS (
  SELECT CASE WHEN name = 'Not Rated' THEN 'Unrated' ELSE name END AS name,
         CASE WHEN rating = 'Not Rated' THEN 'Unrated' ELSE rating END AS rating,
         CASE WHEN genre = 'Not Rated' THEN 'Unrated' ELSE genre END AS genre,
         year,
         CASE WHEN released = 'Not Rated' THEN 'Unrated' ELSE released END AS released,
         score,
         CAST(trunc(votes) AS BIGINT) AS votes,
         CASE WHEN director = 'Not Rated' THEN 'Unrated' ELSE director END AS director,
         CASE WHEN writer = 'Not Rated' THEN 'Unrated' ELSE writer END AS writer,
         CASE WHEN star = 'Not Rated' THEN 'Unrated' ELSE star END AS star,
         CASE WHEN country = 'Not Rated' THEN 'Unrated' ELSE country END AS country,
         CAST(trunc(budget) AS BIGINT) AS budget,
         CAST(trunc(gross) AS BIGINT) AS gross,
         CASE WHEN company = 'Not Rated' THEN 'Unrated' ELSE company END AS company,
         CAST(trunc(runtime) AS BIGINT) AS runtime
  FROM films
  WHERE NOT name IS NULL AND NOT rating IS NULL AND NOT genre IS NULL AND NOT year IS NULL AND NOT released IS NULL AND NOT (score IS NULL OR isnan(score)) AND NOT (votes IS NULL OR isnan(votes)) AND NOT director IS NULL AND NOT writer IS NULL AND NOT star IS NULL AND NOT country IS NULL AND NOT (budget IS NULL OR isnan(budget)) AND NOT (gross IS NULL OR isnan(gross)) AND NOT company IS NULL AND NOT (runtime IS NULL OR isnan(runtime))
)
SELECT 'raw' AS stage, 'year' AS column_name, count(*) AS rows, count(*) FILTER (WHERE year IS NOT NULL) AS present, count(DISTINCT CASE WHEN year IS NOT NULL THEN CAST(year AS DOUBLE) END) AS distinct_values, min(CASE WHEN year IS NOT NULL THEN CAST(year AS DOUBLE) END) AS min_value, max(CASE WHEN year IS NOT NULL THEN CAST(year AS DOUBLE) END) AS max_value, avg(CASE WHEN year IS NOT NULL THEN CAST(year AS DOUBLE) END) AS mean_value FROM films
UNION ALL
SELECT 'raw' AS stage, 'score' AS column_name, count(*) AS rows, count(*) FILTER (WHERE NOT (score IS NULL OR isnan(score))) AS present, count(DISTINCT CASE WHEN NOT (score IS NULL OR isnan(score)) THEN CAST(score AS DOUBLE) END) AS distinct_values, min(CASE WHEN NOT (score IS NULL OR isnan(score)) THEN CAST(score AS DOUBLE) END) AS min_value, max(CASE WHEN NOT (score IS NULL OR isnan(score)) THEN CAST(score AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT (score IS NULL OR isnan(score)) THEN CAST(score AS DOUBLE) END) AS mean_value FROM films
UNION ALL
SELECT 'raw' AS stage, 'votes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE NOT (votes IS NULL OR isnan(votes))) AS present, count(DISTINCT CASE WHEN NOT (votes IS NULL OR isnan(votes)) THEN CAST(votes AS DOUBLE) END) AS distinct_values, min(CASE WHEN NOT (votes IS NULL OR isnan(votes)) THEN CAST(votes AS DOUBLE) END) AS min_value, max(CASE WHEN NOT (votes IS NULL OR isnan(votes)) THEN CAST(votes AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT (votes IS NULL OR isnan(votes)) THEN CAST(votes AS DOUBLE) END) AS mean_value FROM films
UNION ALL
SELECT 'raw' AS stage, 'budget' AS column_name, count(*) AS rows, count(*) FILTER (WHERE NOT (budget IS NULL OR isnan(budget))) AS present, count(DISTINCT CASE WHEN NOT (budget IS NULL OR isnan(budget)) THEN CAST(budget AS DOUBLE) END) AS distinct_values, min(CASE WHEN NOT (budget IS NULL OR isnan(budget)) THEN CAST(budget AS DOUBLE) END) AS min_value, max(CASE WHEN NOT (budget IS NULL OR isnan(budget)) THEN CAST(budget AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT (budget IS NULL OR isnan(budget)) THEN CAST(budget AS DOUBLE) END) AS mean_value FROM films
UNION ALL
SELECT 'raw' AS stage, 'gross' AS column_name, count(*) AS rows, count(*) FILTER (WHERE NOT (gross IS NULL OR isnan(gross))) AS present, count(DISTINCT CASE WHEN NOT (gross IS NULL OR isnan(gross)) THEN CAST(gross AS DOUBLE) END) AS distinct_values, min(CASE WHEN NOT (gross IS NULL OR isnan(gross)) THEN CAST(gross AS DOUBLE) END) AS min_value, max(CASE WHEN NOT (gross IS NULL OR isnan(gross)) THEN CAST(gross AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT (gross IS NULL OR isnan(gross)) THEN CAST(gross AS DOUBLE) END) AS mean_value FROM films
UNION ALL
SELECT 'raw' AS stage, 'runtime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE NOT (runtime IS NULL OR isnan(runtime))) AS present, count(DISTINCT CASE WHEN NOT (runtime IS NULL OR isnan(runtime)) THEN CAST(runtime AS DOUBLE) END) AS distinct_values, min(CASE WHEN NOT (runtime IS NULL OR isnan(runtime)) THEN CAST(runtime AS DOUBLE) END) AS min_value, max(CASE WHEN NOT (runtime IS NULL OR isnan(runtime)) THEN CAST(runtime AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT (runtime IS NULL OR isnan(runtime)) THEN CAST(runtime AS DOUBLE) END) AS mean_value FROM films
UNION ALL
SELECT 'clean' AS stage, 'year' AS column_name, count(*) AS rows, count(*) FILTER (WHERE year IS NOT NULL) AS present, count(DISTINCT CASE WHEN year IS NOT NULL THEN CAST(year AS DOUBLE) END) AS distinct_values, min(CASE WHEN year IS NOT NULL THEN CAST(year AS DOUBLE) END) AS min_value, max(CASE WHEN year IS NOT NULL THEN CAST(year AS DOUBLE) END) AS max_value, avg(CASE WHEN year IS NOT NULL THEN CAST(year AS DOUBLE) END) AS mean_value FROM clean
UNION ALL
SELECT 'clean' AS stage, 'score' AS column_name, count(*) AS rows, count(*) FILTER (WHERE NOT (score IS NULL OR isnan(score))) AS present, count(DISTINCT CASE WHEN NOT (score IS NULL OR isnan(score)) THEN CAST(score AS DOUBLE) END) AS distinct_values, min(CASE WHEN NOT (score IS NULL OR isnan(score)) THEN CAST(score AS DOUBLE) END) AS min_value, max(CASE WHEN NOT (score IS NULL OR isnan(score)) THEN CAST(score AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT (score IS NULL OR isnan(score)) THEN CAST(score AS DOUBLE) END) AS mean_value FROM clean
UNION ALL
SELECT 'clean' AS stage, 'votes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE votes IS NOT NULL) AS present, count(DISTINCT CASE WHEN votes IS NOT NULL THEN CAST(votes AS DOUBLE) END) AS distinct_values, min(CASE WHEN votes IS NOT NULL THEN CAST(votes AS DOUBLE) END) AS min_value, max(CASE WHEN votes IS NOT NULL THEN CAST(votes AS DOUBLE) END) AS max_value, avg(CASE WHEN votes IS NOT NULL THEN CAST(votes AS DOUBLE) END) AS mean_value FROM clean
UNION ALL
SELECT 'clean' AS stage, 'budget' AS column_name, count(*) AS rows, count(*) FILTER (WHERE budget IS NOT NULL) AS present, count(DISTINCT CASE WHEN budget IS NOT NULL THEN CAST(budget AS DOUBLE) END) AS distinct_values, min(CASE WHEN budget IS NOT NULL THEN CAST(budget AS DOUBLE) END) AS min_value, max(CASE WHEN budget IS NOT NULL THEN CAST(budget AS DOUBLE) END) AS max_value, avg(CASE WHEN budget IS NOT NULL THEN CAST(budget AS DOUBLE) END) AS mean_value FROM clean
UNION ALL
SELECT 'clean' AS stage, 'gross' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gross IS NOT NULL) AS present, count(DISTINCT CASE WHEN gross IS NOT NULL THEN CAST(gross AS DOUBLE) END) AS distinct_values, min(CASE WHEN gross IS NOT NULL THEN CAST(gross AS DOUBLE) END) AS min_value, max(CASE WHEN gross IS NOT NULL THEN CAST(gross AS DOUBLE) END) AS max_value, avg(CASE WHEN gross IS NOT NULL THEN CAST(gross AS DOUBLE) END) AS mean_value FROM clean
UNION ALL
SELECT 'clean' AS stage, 'runtime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE runtime IS NOT NULL) AS present, count(DISTINCT CASE WHEN runtime IS NOT NULL THEN CAST(runtime AS DOUBLE) END) AS distinct_values, min(CASE WHEN runtime IS NOT NULL THEN CAST(runtime AS DOUBLE) END) AS min_value, max(CASE WHEN runtime IS NOT NULL THEN CAST(runtime AS DOUBLE) END) AS max_value, avg(CASE WHEN runtime IS NOT NULL THEN CAST(runtime AS DOUBLE) END) AS mean_value FROM clean
