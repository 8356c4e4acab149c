WITH days AS (
  SELECT * FROM epi_deaths WHERE continent <> ''
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC NULLS LAST, new_cases DESC NULLS LAST,
                             new_deaths DESC NULLS LAST, population DESC NULLS LAST) = 1
),
weeks AS (
  SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS reported_days,
         CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
         arg_max_null(population, date) AS population
  FROM days GROUP BY 1, 2
)
SELECT w.location, w.week_start, w.reported_days, w.new_cases, w.new_deaths,
       CASE WHEN w.population > 0 THEN CAST(w.new_cases AS DOUBLE) / w.population * 100000 END AS cases_per_100k,
       CASE WHEN b.new_cases > 0 THEN CAST(w.new_cases AS DOUBLE) / b.new_cases - 1 END AS case_growth
FROM weeks w LEFT JOIN weeks b ON b.location = w.location AND b.week_start = w.week_start - 7
