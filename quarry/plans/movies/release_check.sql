WITH p AS (
  SELECT name, year, released,
         CASE WHEN regexp_matches(released, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{1,2}), ([0-9]{4}) \(.*\)$') THEN
           TRY_CAST(regexp_extract(released, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{1,2}), ([0-9]{4}) \(.*\)$', 3) || '-' ||
                    lpad(CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'], regexp_extract(released, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{1,2}), ([0-9]{4}) \(.*\)$', 1)) AS VARCHAR), 2, '0') || '-' ||
                    lpad(regexp_extract(released, '^(January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{1,2}), ([0-9]{4}) \(.*\)$', 2), 2, '0') AS DATE) END AS release_date,
         CASE WHEN regexp_matches(released, '\([^()]*\)[^()]*$') THEN regexp_extract(released, '\(([^()]*)\)[^()]*$', 1) END AS release_country
  FROM films
)
SELECT name, year, released, release_date, release_country, year(release_date) <> year AS year_mismatch FROM p
