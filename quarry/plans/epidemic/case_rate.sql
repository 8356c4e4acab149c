SELECT location, date, population, total_cases,
       CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100 AS case_rate
FROM epi_deaths WHERE continent <> '' ORDER BY location, date
