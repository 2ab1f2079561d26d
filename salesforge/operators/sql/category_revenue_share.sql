WITH c AS (SELECT Product_Category, sum(CAST(Price * Units_Sold AS DECIMAL(38, 10))) AS rev FROM {silver} s GROUP BY 1),
t AS (SELECT sum(rev) AS total FROM c)
SELECT Product_Category, CAST(round(CAST(rev AS DECIMAL(38, 10)), 2) AS DOUBLE) AS Total_Ventas,
       CAST(round(CAST(CASE WHEN total = 0 THEN NULL ELSE 100 * rev / total END AS DECIMAL(38, 10)), 2) AS DOUBLE) AS share_pct
FROM c CROSS JOIN t
