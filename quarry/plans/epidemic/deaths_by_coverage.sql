WITH days AS (
  SELECT * FROM epi_deaths WHERE continent <> ''
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC NULLS LAST, new_cases DESC NULLS LAST,
                             new_deaths DESC NULLS LAST, population DESC NULLS LAST) = 1
),
doses AS (
  SELECT location, date, CASE WHEN people_vaccinated IS NULL THEN NULL
           WHEN regexp_extract(people_vaccinated, '^-?[0-9]+') = '' THEN 0
           ELSE TRY_CAST(regexp_extract(people_vaccinated, '^-?[0-9]+') AS BIGINT) END AS people
  FROM epi_vaccinations
),
counted AS (
  SELECT d.*, greatest(coalesce((SELECT max(people) FROM doses v WHERE v.location = d.location AND v.date <= d.date), 0), 0) AS vaccinated
  FROM days d WHERE population > 0
)
SELECT CAST(least(CAST(vaccinated AS HUGEINT) * 10 // population, 10) * 10 AS INTEGER) AS coverage_band, count(*) AS location_days,
       CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       CASE WHEN sum(new_cases) > 0 THEN CAST(sum(new_deaths) AS DOUBLE) / sum(new_cases) * 100 END AS death_rate
FROM counted GROUP BY 1
