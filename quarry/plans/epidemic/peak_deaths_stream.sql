SELECT location, max(total_deaths) AS HighestDeathCount, max(date) AS last_report
FROM epi_deaths WHERE continent <> '' GROUP BY location
