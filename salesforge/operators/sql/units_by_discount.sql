SELECT Discount AS descuento, avg(Units_Sold) AS unidades_promedio
FROM {silver} s
GROUP BY 1
ORDER BY 1 ASC NULLS FIRST
