SELECT Customer_Segment,
       CAST(round(CAST(sum(CAST(Discount AS DECIMAL(38, 10))) / count(Discount) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS "Descuento_Promedio_%",
       CAST(round(CAST(sum(CAST(Price AS DECIMAL(38, 10))) / count(Price) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS Precio_Promedio,
       count(*) AS Num_Compras
FROM {silver} s
GROUP BY Customer_Segment
ORDER BY "Descuento_Promedio_%" DESC, Customer_Segment ASC
