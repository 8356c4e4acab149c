SELECT date,
       CAST(sum(new_cases) AS BIGINT) AS TotalNewCases,
       CAST(sum(new_deaths) AS BIGINT) AS TotalNewDeaths,
       CAST(sum(new_deaths) AS DOUBLE) / NULLIF(CAST(sum(new_cases) AS DOUBLE), 0) * 100 AS NewGlobalDeathRate
FROM epi_deaths WHERE continent <> ''
GROUP BY date ORDER BY date
