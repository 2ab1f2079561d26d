SELECT count(*) AS Total_Transacciones,
       CAST(round(CAST(sum(CAST(Price AS DECIMAL(38, 10))) / count(Price) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS Precio_Promedio,
       CAST(round(CAST(sum(CAST(Discount AS DECIMAL(38, 10))) / count(Discount) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS "Descuento_Promedio_%",
       CAST(round(CAST(sum(CAST(Marketing_Spend AS DECIMAL(38, 10))) / count(Marketing_Spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS Marketing_Spend_Promedio,
       CAST(sum(Units_Sold) AS BIGINT) AS Total_Unidades_Vendidas
FROM {silver} s
