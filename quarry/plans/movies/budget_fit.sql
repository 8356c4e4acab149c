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
SELECT regr_count(gross, budget) AS n, regr_slope(gross, budget) AS slope, regr_intercept(gross, budget) AS intercept,
       regr_r2(gross, budget) AS r2, regr_avgx(gross, budget) AS x_mean
FROM clean
