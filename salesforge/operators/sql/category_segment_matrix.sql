SELECT Product_Category, Customer_Segment, CAST(round(CAST(sum(CAST(Price * Units_Sold AS DECIMAL(38, 10))) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS Total_Ventas,
       CAST(sum(Units_Sold) AS BIGINT) AS Unidades_Vendidas, count(*) AS Num_Transacciones
FROM {silver} s
GROUP BY 1, 2
