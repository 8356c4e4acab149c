WITH filled AS (
  SELECT h.UniqueID, h.ParcelID, h.LandUse,
         CASE WHEN h.PropertyAddress = '' THEN coalesce(d.donor, h.PropertyAddress) ELSE h.PropertyAddress END AS PropertyAddress,
         h.SaleDate, h.SalePrice, h.LegalReference, h.SoldAsVacant, h.OwnerName, h.OwnerAddress, h.Acreage,
         h.TaxDistrict, h.LandValue, h.BuildingValue, h.TotalValue, h.YearBuilt, h.Bedrooms, h.FullBath, h.HalfBath
  FROM home_sales h
  LEFT JOIN (SELECT ParcelID, arg_min(PropertyAddress, UniqueID) AS donor
             FROM home_sales WHERE PropertyAddress <> '' GROUP BY ParcelID) d
    ON h.ParcelID = d.ParcelID
),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference
                                 ORDER BY UniqueID) AS rn
    FROM filled) WHERE rn = 1
)
SELECT UniqueID, ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference FROM deduped
