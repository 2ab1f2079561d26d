WITH y AS (
  SELECT Product_Category, CAST(year(Date) AS INTEGER) AS year, sum(Price * Units_Sold) AS revenue
  FROM {silver} s WHERE Date IS NOT NULL GROUP BY 1, 2
)
SELECT a.Product_Category, a.year, a.revenue, p.revenue AS prev_revenue,
       CAST(round(CAST(CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
                  ELSE 100 * (a.revenue - p.revenue) / p.revenue END AS DECIMAL(38, 10)), 2) AS DOUBLE) AS growth_pct
FROM y a LEFT JOIN y p ON p.Product_Category = a.Product_Category AND p.year = a.year - 1
