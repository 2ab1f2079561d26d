SELECT Product_Category AS categoria_producto, CAST(round(CAST(sum(CAST(Price AS DECIMAL(38, 10))) / count(Price) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS precio_promedio,
       CAST(sum(Units_Sold) AS BIGINT) AS unidades_vendidas
FROM {silver} s
GROUP BY 1
ORDER BY precio_promedio DESC, categoria_producto ASC
