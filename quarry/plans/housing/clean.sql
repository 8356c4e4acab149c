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
),
clean AS (
  SELECT UniqueID, ParcelID,
         CASE WHEN LandUse IN ('VACANT RES LAND', 'VACANT RESIENTIAL LAND') THEN 'VACANT RESIDENTIAL LAND'
              WHEN starts_with(LandUse, 'GREENBELT/RES') THEN 'GREENBELT'
              WHEN LandUse = 'RESTURANT/CAFETERIA' THEN 'RESTAURANT/CAFETERIA'
              ELSE LandUse END AS LandUse,
         SaleDate, SalePrice, LegalReference,
         CASE WHEN SoldAsVacant = 'Y' THEN 'Yes' WHEN SoldAsVacant = 'N' THEN 'No' ELSE SoldAsVacant END AS SoldAsVacant,
         OwnerName, Acreage, LandValue, BuildingValue, TotalValue, YearBuilt, Bedrooms, FullBath, HalfBath,
         CASE WHEN PropertyAddress IS NULL THEN NULL
              WHEN strpos(PropertyAddress, ',') > 0 THEN substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1)
              ELSE '' END AS PropertyStreetAddress,
         substr(PropertyAddress, strpos(PropertyAddress, ',') + 1) AS PropertyCity,
         string_split(OwnerAddress, ',')[1] AS OwnerStreetAddress,
         string_split(OwnerAddress, ',')[greatest(len(string_split(OwnerAddress, ',')) - 1, 1)] AS OwnerCity,
         string_split(OwnerAddress, ',')[-1] AS OwnerState
  FROM deduped
)
SELECT * FROM clean
