WITH pairs AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         CASE WHEN new_vaccinations IS NULL THEN NULL WHEN regexp_extract(new_vaccinations, '^-?[0-9]+') = '' THEN 0 ELSE TRY_CAST(regexp_extract(new_vaccinations, '^-?[0-9]+') AS BIGINT) END AS n
  FROM epi_deaths d JOIN epi_vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent <> ''
)
SELECT continent AS Continent, location AS Location, date AS Date, population AS Population, new_vaccinations AS New_Vaccinations,
       CAST(sum(n) OVER (PARTITION BY location ORDER BY date
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS RollingPeopleVaccinated,
       CAST(sum(n) OVER (PARTITION BY location ORDER BY date
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / NULLIF(CAST(population AS DOUBLE), 0) * 100 AS RollingPercentVaccinated
FROM pairs
