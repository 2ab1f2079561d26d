WITH m AS (
  SELECT year(Date) AS year, month(Date) AS month, Product_Category, sum(CAST(Price * Units_Sold AS DECIMAL(38, 10))) AS rev
  FROM {silver} s WHERE Date IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY rev DESC, Product_Category ASC) AS rnk FROM m
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(rnk AS INTEGER) AS rank,
       Product_Category, CAST(round(CAST(rev AS DECIMAL(38, 10)), 2) AS DOUBLE) AS Total_Ventas
FROM r WHERE rnk <= 3
