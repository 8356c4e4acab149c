WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC) AS rn
                 FROM epi_deaths WHERE location IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
),
v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC) AS rn
                 FROM epi_vaccinations WHERE location IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
)
SELECT d.iso_code, d.continent, d.location, d.date, d.population, d.total_cases, d.new_cases,
       d.total_deaths, d.new_deaths, d.loaded_at,
       CASE WHEN v.new_vaccinations IS NULL THEN NULL
            WHEN regexp_extract(v.new_vaccinations, '^-?[0-9]+') = '' THEN 0
            ELSE TRY_CAST(regexp_extract(v.new_vaccinations, '^-?[0-9]+') AS BIGINT) END AS new_vaccinations
FROM d LEFT JOIN v ON d.location = v.location AND d.date = v.date
