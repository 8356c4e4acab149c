SELECT UniqueID, OwnerAddress,
       string_split(OwnerAddress, ',')[1] AS OwnerStreetAddress,
       string_split(OwnerAddress, ',')[greatest(len(string_split(OwnerAddress, ',')) - 1, 1)] AS OwnerCity,
       string_split(OwnerAddress, ',')[-1] AS OwnerState
FROM home_sales
