SELECT Product_Category, CAST(round(CAST(sum(CAST(Price * Units_Sold AS DECIMAL(38, 10))) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS Total_Ventas,
       CAST(round(CAST(sum(CAST(Price AS DECIMAL(38, 10))) / count(Price) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS Precio_Promedio, CAST(sum(Units_Sold) AS BIGINT) AS Unidades_Vendidas,
       count(*) AS Num_Transacciones
FROM {silver} s
GROUP BY Product_Category
ORDER BY Total_Ventas DESC, Product_Category ASC
