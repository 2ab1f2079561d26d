WITH d AS (
  SELECT Product_Category, Date, CAST(sum(Units_Sold) AS BIGINT) AS units
  FROM {silver} s WHERE Date IS NOT NULL GROUP BY 1, 2
)
SELECT Product_Category, Date, units,
       CAST(sum(units) OVER (PARTITION BY Product_Category ORDER BY Date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_units
FROM d
