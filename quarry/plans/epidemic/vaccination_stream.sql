WITH rows AS (SELECT DISTINCT * FROM epi_vaccinations),
per_day AS (
  SELECT location, date, CAST(sum(CASE WHEN new_vaccinations IS NULL THEN NULL WHEN regexp_extract(new_vaccinations, '^-?[0-9]+') = '' THEN 0 ELSE TRY_CAST(regexp_extract(new_vaccinations, '^-?[0-9]+') AS BIGINT) END) AS BIGINT) AS vaccinations FROM rows GROUP BY location, date
)
SELECT location, date, vaccinations,
       CAST(sum(vaccinations) OVER (PARTITION BY location ORDER BY date
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS to_date
FROM per_day
