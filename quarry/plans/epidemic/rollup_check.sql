WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC) AS rn FROM epi_deaths
),
latest AS (SELECT * FROM ranked WHERE rn = 1),
members AS (
  SELECT continent AS location, date, count(*) AS countries,
         sum(new_cases) AS member_new_cases, sum(new_deaths) AS member_new_deaths
  FROM latest WHERE continent IS NOT NULL AND continent <> ''
  GROUP BY continent, date
),
rollups AS (
  SELECT location, date, new_cases, new_deaths FROM latest
  WHERE continent = ''
    AND location IN (SELECT continent FROM latest WHERE continent IS NOT NULL AND continent <> '')
),
days AS (
  SELECT r.location, r.date, r.new_cases, r.new_deaths, m.countries, m.member_new_cases, m.member_new_deaths
  FROM rollups r LEFT JOIN members m ON r.location = m.location AND r.date = m.date
)
SELECT location AS continent,
       count(*) AS days,
       count(*) FILTER (WHERE new_cases IS NOT NULL AND countries IS NOT NULL) AS new_cases_checked_days,
       count(*) FILTER (WHERE new_cases IS NOT NULL AND countries IS NOT NULL
                          AND new_cases = coalesce(member_new_cases, 0)) AS new_cases_matched_days,
       CAST(max(abs(new_cases - coalesce(member_new_cases, 0)))
            FILTER (WHERE new_cases IS NOT NULL AND countries IS NOT NULL) AS BIGINT) AS new_cases_max_gap,
       min(date) FILTER (WHERE new_cases IS NOT NULL AND countries IS NOT NULL
                           AND new_cases <> coalesce(member_new_cases, 0)) AS new_cases_first_mismatch,
       count(*) FILTER (WHERE new_deaths IS NOT NULL AND countries IS NOT NULL) AS new_deaths_checked_days,
       count(*) FILTER (WHERE new_deaths IS NOT NULL AND countries IS NOT NULL
                          AND new_deaths = coalesce(member_new_deaths, 0)) AS new_deaths_matched_days,
       CAST(max(abs(new_deaths - coalesce(member_new_deaths, 0)))
            FILTER (WHERE new_deaths IS NOT NULL AND countries IS NOT NULL) AS BIGINT) AS new_deaths_max_gap,
       min(date) FILTER (WHERE new_deaths IS NOT NULL AND countries IS NOT NULL
                           AND new_deaths <> coalesce(member_new_deaths, 0)) AS new_deaths_first_mismatch
FROM days
GROUP BY location
