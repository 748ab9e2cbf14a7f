-- Uses: housing_by_land_use
SELECT * FROM housing_by_land_use
