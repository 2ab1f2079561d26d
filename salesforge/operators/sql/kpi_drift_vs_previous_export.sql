WITH prev AS (
  SELECT json_extract_string(doc, '$.Product_Category') AS Product_Category,
         TRY_CAST(json_extract_string(doc, '$.Total_Ventas') AS DOUBLE) AS previous_total
  FROM kpi_collections WHERE collection = 'ventas_categoria'
), cur AS (
  SELECT Product_Category, CAST(round(CAST(sum(CAST(Price * Units_Sold AS DECIMAL(38, 10))) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS current_total FROM {silver} s GROUP BY 1
)
SELECT coalesce(cur.Product_Category, prev.Product_Category) AS Product_Category, previous_total, current_total,
       current_total - previous_total AS change
FROM prev FULL OUTER JOIN cur ON prev.Product_Category = cur.Product_Category
