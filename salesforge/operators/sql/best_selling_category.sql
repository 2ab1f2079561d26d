WITH top5 AS (
  SELECT Product_Category, CAST(sum(Units_Sold) AS BIGINT) AS units FROM {silver} s
  GROUP BY 1 ORDER BY units DESC, Product_Category ASC LIMIT 5
)
SELECT Product_Category AS categoria_producto, units AS unidades_vendidas
FROM top5 ORDER BY units DESC, Product_Category ASC LIMIT 1
