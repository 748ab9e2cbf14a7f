-- The attribute names behind each parcel column, in order of preference.
SELECT column_name, unnest(keys) AS key, generate_subscripts(keys, 1) AS preference
FROM (VALUES
    ('parcel_id', ['APN']),
    ('owner_name', ['Owner', 'OwnerName', 'OwnerName1']),
    ('property_address', ['PropAddr', 'PropertyAddress', 'Address', 'SitusAddress']),
    ('property_city', ['PropCity', 'PropertyCity', 'SitusCity', 'City']),
    ('property_state', ['PropState', 'PropertyState', 'State']),
    ('property_zip_code', ['PropZip', 'PropertyZip', 'Zip']),
    ('land_use_description', ['LUDesc', 'LandUse', 'LandUseDescription', 'LUCode']),
    ('total_appraised_value', ['TotlAppr', 'TotalAppr', 'TotalAppraisal', 'TotalAppraisedValue']),
    ('land_appraised_value', ['LandAppr', 'LandAppraisal', 'LandAppraisedValue']),
    ('improvement_appraised_value', ['ImprAppr', 'ImprovementAppr', 'ImprovementAppraisal']),
    ('acres', ['Acres', 'DeededAcreage']),
    ('sale_price', ['SalePrice', 'SaleAmount'])
) AS columns_and_keys (column_name, keys)
