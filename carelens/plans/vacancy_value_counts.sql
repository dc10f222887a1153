SELECT sold_as_vacant AS raw_value,
       CASE sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END AS recoded,
       COUNT(*) AS rows
FROM property_sales WHERE sold_as_vacant IS NOT NULL GROUP BY sold_as_vacant
