SELECT substr(strftime(Date, '%d-%m-%Y'), 4, 2) AS mes, count(*) AS num_ventas,
       CAST(sum(Units_Sold) AS BIGINT) AS unidades_totales
FROM {silver} s
GROUP BY 1
ORDER BY 1 ASC NULLS FIRST
