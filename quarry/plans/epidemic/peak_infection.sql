SELECT location, population,
       max(total_cases) AS HighestInfectionCount,
       max(CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100) AS HighestInfectionRate
FROM epi_deaths WHERE continent <> ''
GROUP BY location, population
ORDER BY HighestInfectionRate DESC NULLS LAST, location
