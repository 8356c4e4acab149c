SELECT a.ParcelID, a.UniqueID AS a_UniqueID, a.PropertyAddress AS a_PropertyAddress,
       b.UniqueID AS b_UniqueID, b.PropertyAddress AS b_PropertyAddress
FROM home_sales a JOIN home_sales b ON a.ParcelID = b.ParcelID AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress = ''
