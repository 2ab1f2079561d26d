WITH raw AS (
  SELECT 'Product_Category' AS column_name, Product_Category AS raw FROM txn_bronze WHERE Product_Category IS NOT NULL
  UNION ALL
  SELECT 'Customer_Segment', Customer_Segment FROM txn_bronze WHERE Customer_Segment IS NOT NULL
)
SELECT column_name, trim(replace(upper(raw), 'ẞ', 'SS'), ' ') AS normalized_value,
       count(DISTINCT raw) AS raw_variants, count(*) AS rows
FROM raw
GROUP BY 1, 2
HAVING count(DISTINCT raw) >= 2
