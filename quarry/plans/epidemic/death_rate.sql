SELECT location, date, population, total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) / NULLIF(CAST(total_cases AS DOUBLE), 0) * 100 AS death_rate
FROM epi_deaths WHERE continent <> '' ORDER BY location, date
