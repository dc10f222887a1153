SELECT unique_id, kept_unique_id, CAST(dup_rank AS INTEGER) AS dup_rank FROM (
  SELECT unique_id,
         MIN(unique_id) OVER k AS kept_unique_id,
         ROW_NUMBER() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date,
                            legal_reference ORDER BY unique_id) AS dup_rank
  FROM property_sales
  WINDOW k AS (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference))
WHERE dup_rank > 1
