WITH known AS (
  SELECT parcel_id, arg_min(property_address, unique_id) AS address
  FROM property_sales WHERE property_address <> '' GROUP BY parcel_id),
fixed AS (
  SELECT s.unique_id, s.property_address, COALESCE(NULLIF(s.property_address, ''), k.address) AS new_address, s.sale_date,
         strftime(COALESCE(CASE WHEN regexp_full_match(s.sale_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(s.sale_date AS DATE) END,
                           try_strptime(regexp_replace(regexp_replace(trim(s.sale_date), '\s+', ' ', 'g'), '\s*,\s*', ', ', 'g'), '%B %-d, %Y')), '%Y-%m-%d') AS new_date,
         s.sold_as_vacant, CASE s.sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE s.sold_as_vacant END AS new_vacant
  FROM property_sales s LEFT JOIN known k ON k.parcel_id = s.parcel_id)
SELECT unique_id, 'property_address' AS column_name, property_address AS old_value, new_address AS new_value FROM fixed WHERE property_address IS DISTINCT FROM new_address
UNION ALL SELECT unique_id, 'sale_date', sale_date, new_date FROM fixed WHERE sale_date IS DISTINCT FROM new_date
UNION ALL SELECT unique_id, 'sold_as_vacant', sold_as_vacant, new_vacant FROM fixed WHERE sold_as_vacant IS DISTINCT FROM new_vacant
