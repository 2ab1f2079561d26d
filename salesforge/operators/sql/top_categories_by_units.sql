SELECT Product_Category, CAST(sum(Units_Sold) AS BIGINT) AS Unidades_Vendidas
FROM {silver} s
GROUP BY Product_Category
ORDER BY Unidades_Vendidas DESC, Product_Category ASC
LIMIT 5
