SELECT iso_code, continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC) AS rn FROM epi_deaths)
WHERE rn = 1
