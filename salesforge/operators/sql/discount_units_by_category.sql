SELECT Product_Category, Discount, count(*) AS rows, avg(Units_Sold) AS unidades_promedio
FROM {silver} s
GROUP BY 1, 2
