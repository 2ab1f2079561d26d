WITH s AS (SELECT * FROM {silver} x),
c AS (SELECT count(DISTINCT Product_Category) AS n FROM s),
g AS (SELECT count(*) AS n FROM (SELECT DISTINCT Customer_Segment FROM s))
SELECT 'ventas_silver' AS table_name, (SELECT count(*) FROM s) AS row_count
UNION ALL SELECT 'ventas_categoria_gold', (SELECT count(*) FROM (SELECT DISTINCT Product_Category FROM s))
UNION ALL SELECT 'descuentos_segmento_gold', (SELECT n FROM g)
UNION ALL SELECT 'top_categorias_gold', least(5, (SELECT count(*) FROM (SELECT DISTINCT Product_Category FROM s)))
