SELECT CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month,
       count(*) AS num_ventas, CAST(sum(Units_Sold) AS BIGINT) AS unidades_totales
FROM {silver} s
GROUP BY 1, 2
ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST
