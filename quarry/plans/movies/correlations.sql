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
SELECT 'year' AS x, 'year' AS y, CASE WHEN var_pop(CAST(year AS DOUBLE)) > 0 THEN 1.0 END AS r FROM clean
UNION ALL
SELECT 'year' AS x, 'score' AS y, CASE WHEN var_pop(CAST(year AS DOUBLE)) > 0 AND var_pop(CAST(score AS DOUBLE)) > 0 THEN corr(CAST(score AS DOUBLE), CAST(year AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'year' AS x, 'votes' AS y, CASE WHEN var_pop(CAST(year AS DOUBLE)) > 0 AND var_pop(CAST(votes AS DOUBLE)) > 0 THEN corr(CAST(votes AS DOUBLE), CAST(year AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'year' AS x, 'budget' AS y, CASE WHEN var_pop(CAST(year AS DOUBLE)) > 0 AND var_pop(CAST(budget AS DOUBLE)) > 0 THEN corr(CAST(budget AS DOUBLE), CAST(year AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'year' AS x, 'gross' AS y, CASE WHEN var_pop(CAST(year AS DOUBLE)) > 0 AND var_pop(CAST(gross AS DOUBLE)) > 0 THEN corr(CAST(gross AS DOUBLE), CAST(year AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'year' AS x, 'runtime' AS y, CASE WHEN var_pop(CAST(year AS DOUBLE)) > 0 AND var_pop(CAST(runtime AS DOUBLE)) > 0 THEN corr(CAST(runtime AS DOUBLE), CAST(year AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'score' AS x, 'year' AS y, CASE WHEN var_pop(CAST(score AS DOUBLE)) > 0 AND var_pop(CAST(year AS DOUBLE)) > 0 THEN corr(CAST(year AS DOUBLE), CAST(score AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'score' AS x, 'score' AS y, CASE WHEN var_pop(CAST(score AS DOUBLE)) > 0 THEN 1.0 END AS r FROM clean
UNION ALL
SELECT 'score' AS x, 'votes' AS y, CASE WHEN var_pop(CAST(score AS DOUBLE)) > 0 AND var_pop(CAST(votes AS DOUBLE)) > 0 THEN corr(CAST(votes AS DOUBLE), CAST(score AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'score' AS x, 'budget' AS y, CASE WHEN var_pop(CAST(score AS DOUBLE)) > 0 AND var_pop(CAST(budget AS DOUBLE)) > 0 THEN corr(CAST(budget AS DOUBLE), CAST(score AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'score' AS x, 'gross' AS y, CASE WHEN var_pop(CAST(score AS DOUBLE)) > 0 AND var_pop(CAST(gross AS DOUBLE)) > 0 THEN corr(CAST(gross AS DOUBLE), CAST(score AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'score' AS x, 'runtime' AS y, CASE WHEN var_pop(CAST(score AS DOUBLE)) > 0 AND var_pop(CAST(runtime AS DOUBLE)) > 0 THEN corr(CAST(runtime AS DOUBLE), CAST(score AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'votes' AS x, 'year' AS y, CASE WHEN var_pop(CAST(votes AS DOUBLE)) > 0 AND var_pop(CAST(year AS DOUBLE)) > 0 THEN corr(CAST(year AS DOUBLE), CAST(votes AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'votes' AS x, 'score' AS y, CASE WHEN var_pop(CAST(votes AS DOUBLE)) > 0 AND var_pop(CAST(score AS DOUBLE)) > 0 THEN corr(CAST(score AS DOUBLE), CAST(votes AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'votes' AS x, 'votes' AS y, CASE WHEN var_pop(CAST(votes AS DOUBLE)) > 0 THEN 1.0 END AS r FROM clean
UNION ALL
SELECT 'votes' AS x, 'budget' AS y, CASE WHEN var_pop(CAST(votes AS DOUBLE)) > 0 AND var_pop(CAST(budget AS DOUBLE)) > 0 THEN corr(CAST(budget AS DOUBLE), CAST(votes AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'votes' AS x, 'gross' AS y, CASE WHEN var_pop(CAST(votes AS DOUBLE)) > 0 AND var_pop(CAST(gross AS DOUBLE)) > 0 THEN corr(CAST(gross AS DOUBLE), CAST(votes AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'votes' AS x, 'runtime' AS y, CASE WHEN var_pop(CAST(votes AS DOUBLE)) > 0 AND var_pop(CAST(runtime AS DOUBLE)) > 0 THEN corr(CAST(runtime AS DOUBLE), CAST(votes AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'budget' AS x, 'year' AS y, CASE WHEN var_pop(CAST(budget AS DOUBLE)) > 0 AND var_pop(CAST(year AS DOUBLE)) > 0 THEN corr(CAST(year AS DOUBLE), CAST(budget AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'budget' AS x, 'score' AS y, CASE WHEN var_pop(CAST(budget AS DOUBLE)) > 0 AND var_pop(CAST(score AS DOUBLE)) > 0 THEN corr(CAST(score AS DOUBLE), CAST(budget AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'budget' AS x, 'votes' AS y, CASE WHEN var_pop(CAST(budget AS DOUBLE)) > 0 AND var_pop(CAST(votes AS DOUBLE)) > 0 THEN corr(CAST(votes AS DOUBLE), CAST(budget AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'budget' AS x, 'budget' AS y, CASE WHEN var_pop(CAST(budget AS DOUBLE)) > 0 THEN 1.0 END AS r FROM clean
UNION ALL
SELECT 'budget' AS x, 'gross' AS y, CASE WHEN var_pop(CAST(budget AS DOUBLE)) > 0 AND var_pop(CAST(gross AS DOUBLE)) > 0 THEN corr(CAST(gross AS DOUBLE), CAST(budget AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'budget' AS x, 'runtime' AS y, CASE WHEN var_pop(CAST(budget AS DOUBLE)) > 0 AND var_pop(CAST(runtime AS DOUBLE)) > 0 THEN corr(CAST(runtime AS DOUBLE), CAST(budget AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'gross' AS x, 'year' AS y, CASE WHEN var_pop(CAST(gross AS DOUBLE)) > 0 AND var_pop(CAST(year AS DOUBLE)) > 0 THEN corr(CAST(year AS DOUBLE), CAST(gross AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'gross' AS x, 'score' AS y, CASE WHEN var_pop(CAST(gross AS DOUBLE)) > 0 AND var_pop(CAST(score AS DOUBLE)) > 0 THEN corr(CAST(score AS DOUBLE), CAST(gross AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'gross' AS x, 'votes' AS y, CASE WHEN var_pop(CAST(gross AS DOUBLE)) > 0 AND var_pop(CAST(votes AS DOUBLE)) > 0 THEN corr(CAST(votes AS DOUBLE), CAST(gross AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'gross' AS x, 'budget' AS y, CASE WHEN var_pop(CAST(gross AS DOUBLE)) > 0 AND var_pop(CAST(budget AS DOUBLE)) > 0 THEN corr(CAST(budget AS DOUBLE), CAST(gross AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'gross' AS x, 'gross' AS y, CASE WHEN var_pop(CAST(gross AS DOUBLE)) > 0 THEN 1.0 END AS r FROM clean
UNION ALL
SELECT 'gross' AS x, 'runtime' AS y, CASE WHEN var_pop(CAST(gross AS DOUBLE)) > 0 AND var_pop(CAST(runtime AS DOUBLE)) > 0 THEN corr(CAST(runtime AS DOUBLE), CAST(gross AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'runtime' AS x, 'year' AS y, CASE WHEN var_pop(CAST(runtime AS DOUBLE)) > 0 AND var_pop(CAST(year AS DOUBLE)) > 0 THEN corr(CAST(year AS DOUBLE), CAST(runtime AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'runtime' AS x, 'score' AS y, CASE WHEN var_pop(CAST(runtime AS DOUBLE)) > 0 AND var_pop(CAST(score AS DOUBLE)) > 0 THEN corr(CAST(score AS DOUBLE), CAST(runtime AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'runtime' AS x, 'votes' AS y, CASE WHEN var_pop(CAST(runtime AS DOUBLE)) > 0 AND var_pop(CAST(votes AS DOUBLE)) > 0 THEN corr(CAST(votes AS DOUBLE), CAST(runtime AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'runtime' AS x, 'budget' AS y, CASE WHEN var_pop(CAST(runtime AS DOUBLE)) > 0 AND var_pop(CAST(budget AS DOUBLE)) > 0 THEN corr(CAST(budget AS DOUBLE), CAST(runtime AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'runtime' AS x, 'gross' AS y, CASE WHEN var_pop(CAST(runtime AS DOUBLE)) > 0 AND var_pop(CAST(gross AS DOUBLE)) > 0 THEN corr(CAST(gross AS DOUBLE), CAST(runtime AS DOUBLE)) END AS r FROM clean
UNION ALL
SELECT 'runtime' AS x, 'runtime' AS y, CASE WHEN var_pop(CAST(runtime AS DOUBLE)) > 0 THEN 1.0 END AS r FROM clean
