WITH ranked AS (
  SELECT *, NULLIF(property_address, '') AS address,
         ROW_NUMBER() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date,
                            legal_reference ORDER BY unique_id) AS dup_rank
  FROM property_sales),
known AS (
  SELECT parcel_id, arg_min(address, unique_id) AS parcel_address
  FROM ranked WHERE address IS NOT NULL GROUP BY parcel_id),
kept AS (
  SELECT r.*, COALESCE(r.address, k.parcel_address) AS full_address
  FROM ranked r LEFT JOIN known k ON k.parcel_id = r.parcel_id
  WHERE r.dup_rank = 1)
SELECT unique_id, parcel_id, land_use,
       trim(split_part(full_address, ',', 1)) AS street,
       CASE WHEN strpos(full_address, ',') > 0
            THEN trim(substr(full_address, strpos(full_address, ',') + 1)) END AS town,
       CAST(try_strptime(regexp_replace(regexp_replace(trim(sale_date), '\s+', ' ', 'g'),
                                        '\s*,\s*', ', ', 'g'), '%B %-d, %Y') AS DATE) AS sale_date,
       sale_price, legal_reference,
       CASE sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END
         AS sold_as_vacant,
       trim(split_part(owner_name, ',', 1)) AS owner_last,
       CASE WHEN strpos(owner_name, ',') > 0
            THEN trim(substr(owner_name, strpos(owner_name, ',') + 1)) END AS owner_first,
       total_value
FROM kept
