SELECT 'unique_id' AS column_name, COUNT(*) - COUNT(unique_id) AS nulls, 0 AS empty_strings, COUNT(*) AS rows, CAST(COUNT(*) - COUNT(unique_id) AS DOUBLE) / COUNT(*) AS null_share FROM property_sales UNION ALL SELECT 'parcel_id' AS column_name, COUNT(*) - COUNT(parcel_id) AS nulls, COUNT(CASE WHEN parcel_id = '' THEN 1 END) AS empty_strings, COUNT(*) AS rows, CAST(COUNT(*) - COUNT(parcel_id) AS DOUBLE) / COUNT(*) AS null_share FROM property_sales UNION ALL SELECT 'land_use' AS column_name, COUNT(*) - COUNT(land_use) AS nulls, COUNT(CASE WHEN land_use = '' THEN 1 END) AS empty_strings, COUNT(*) AS rows, CAST(COUNT(*) - COUNT(land_use) AS DOUBLE) / COUNT(*) AS null_share FROM property_sales UNION ALL SELECT 'property_address' AS column_name, COUNT(*) - COUNT(property_address) AS nulls, COUNT(CASE WHEN property_address = '' THEN 1 END) AS empty_strings, COUNT(*) AS rows, CAST(COUNT(*) - COUNT(property_address) AS DOUBLE) / COUNT(*) AS null_share FROM property_sales UNION ALL SELECT 'sale_date' AS column_name, COUNT(*) - COUNT(sale_date) AS nulls, COUNT(CASE WHEN sale_date = '' THEN 1 END) AS empty_strings, COUNT(*) AS rows, CAST(COUNT(*) - COUNT(sale_date) AS DOUBLE) / COUNT(*) AS null_share FROM property_sales UNION ALL SELECT 'sale_price' AS column_name, COUNT(*) - COUNT(sale_price) AS nulls, 0 AS empty_strings, COUNT(*) AS rows, CAST(COUNT(*) - COUNT(sale_price) AS DOUBLE) / COUNT(*) AS null_share FROM property_sales UNION ALL SELECT 'legal_reference' AS column_name, COUNT(*) - COUNT(legal_reference) AS nulls, COUNT(CASE WHEN legal_reference = '' THEN 1 END) AS empty_strings, COUNT(*) AS rows, CAST(COUNT(*) - COUNT(legal_reference) AS DOUBLE) / COUNT(*) AS null_share FROM property_sales UNION ALL SELECT 'sold_as_vacant' AS column_name, COUNT(*) - COUNT(sold_as_vacant) AS nulls, COUNT(CASE WHEN sold_as_vacant = '' THEN 1 END) AS empty_strings, COUNT(*) AS rows, CAST(COUNT(*) - COUNT(sold_as_vacant) AS DOUBLE) / COUNT(*) AS null_share FROM property_sales UNION ALL SELECT 'owner_name' AS column_name, COUNT(*) - COUNT(owner_name) AS nulls, COUNT(CASE WHEN owner_name = '' THEN 1 END) AS empty_strings, COUNT(*) AS rows, CAST(COUNT(*) - COUNT(owner_name) AS DOUBLE) / COUNT(*) AS null_share FROM property_sales UNION ALL SELECT 'total_value' AS column_name, COUNT(*) - COUNT(total_value) AS nulls, 0 AS empty_strings, COUNT(*) AS rows, CAST(COUNT(*) - COUNT(total_value) AS DOUBLE) / COUNT(*) AS null_share FROM property_sales
