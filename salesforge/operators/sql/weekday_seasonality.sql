SELECT CAST(isodow(Date) AS INTEGER) AS weekday, count(*) AS num_ventas,
       CAST(sum(Units_Sold) AS BIGINT) AS unidades_totales, CAST(round(CAST(sum(CAST(Price * Units_Sold AS DECIMAL(38, 10))) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS Total_Ventas
FROM {silver} s
GROUP BY 1
