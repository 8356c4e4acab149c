SELECT location, max(total_deaths) AS HighestDeathCount
FROM epi_deaths WHERE continent <> ''
GROUP BY location ORDER BY HighestDeathCount DESC NULLS LAST, location
