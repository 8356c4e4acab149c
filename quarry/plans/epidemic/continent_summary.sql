WITH d AS (SELECT * FROM epi_deaths WHERE continent <> ''),
per_location AS (
  SELECT location, sum(CASE WHEN new_vaccinations IS NULL THEN NULL WHEN regexp_extract(new_vaccinations, '^-?[0-9]+') = '' THEN 0 ELSE TRY_CAST(regexp_extract(new_vaccinations, '^-?[0-9]+') AS BIGINT) END) AS vaccinations FROM epi_vaccinations GROUP BY location
),
per_continent AS (
  SELECT continent, count(DISTINCT location) AS locations,
         CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
  FROM d GROUP BY continent
),
vacc AS (
  SELECT c.continent, CAST(sum(p.vaccinations) AS BIGINT) AS vaccinations
  FROM (SELECT DISTINCT continent, location FROM d) c JOIN per_location p ON c.location = p.location
  GROUP BY c.continent
)
SELECT pc.continent, pc.locations, pc.new_cases, pc.new_deaths, v.vaccinations
FROM per_continent pc LEFT JOIN vacc v ON pc.continent = v.continent
