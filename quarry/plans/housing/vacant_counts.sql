SELECT SoldAsVacant, count(SoldAsVacant) AS "count" FROM home_sales GROUP BY SoldAsVacant
