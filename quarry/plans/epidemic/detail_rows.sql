SELECT location, date, total_cases, new_cases, total_deaths, population
FROM epi_deaths WHERE continent <> '' ORDER BY location, date
