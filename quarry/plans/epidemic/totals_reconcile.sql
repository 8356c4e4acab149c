WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC) AS rn FROM epi_deaths
),
panel AS (SELECT * FROM ranked WHERE rn = 1),
running AS (
  SELECT location, date, total_cases,
         sum(coalesce(new_cases, 0)) OVER (PARTITION BY location ORDER BY date
                                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_new
  FROM panel
)
SELECT location,
       count(*) AS days,
       count(*) FILTER (WHERE total_cases IS NOT NULL) AS checked_days,
       count(*) FILTER (WHERE total_cases = running_new) AS matched_days,
       min(date) FILTER (WHERE total_cases IS NOT NULL AND total_cases <> running_new) AS first_mismatch,
       CAST(max(abs(total_cases - running_new)) FILTER (WHERE total_cases IS NOT NULL) AS BIGINT) AS max_gap
FROM running GROUP BY location
