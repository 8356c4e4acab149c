SELECT * FROM epi_deaths ORDER BY location, date
