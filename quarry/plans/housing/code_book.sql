WITH stored AS (
  SELECT 'LandUse' AS column_name, LandUse AS stored_value FROM home_sales
  UNION ALL SELECT 'SoldAsVacant', SoldAsVacant FROM home_sales
),
counted AS (
  SELECT column_name, stored_value, lower(stored_value) AS folded, count(*) AS rows
  FROM stored WHERE stored_value IS NOT NULL GROUP BY ALL
)
SELECT column_name, stored_value,
       CASE WHEN column_name = 'LandUse' AND folded IN ('vacant res land', 'vacant resiential land', 'vacant residential land')
              THEN 'VACANT RESIDENTIAL LAND'
            WHEN column_name = 'LandUse' AND (starts_with(folded, 'greenbelt/res') OR folded = 'greenbelt') THEN 'GREENBELT'
            WHEN column_name = 'LandUse' AND folded IN ('resturant/cafeteria', 'restaurant/cafeteria') THEN 'RESTAURANT/CAFETERIA'
            WHEN column_name = 'SoldAsVacant' AND folded IN ('y', 'yes') THEN 'Yes'
            WHEN column_name = 'SoldAsVacant' AND folded IN ('n', 'no') THEN 'No'
            ELSE first_value(stored_value) OVER (PARTITION BY column_name, folded ORDER BY rows DESC, stored_value) END AS standard_value,
       rows
FROM counted
