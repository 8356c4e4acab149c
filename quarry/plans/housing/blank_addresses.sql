SELECT * FROM home_sales WHERE PropertyAddress = ''
