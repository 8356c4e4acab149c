SELECT DISTINCT location FROM epi_deaths WHERE continent = ''
