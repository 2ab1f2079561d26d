WITH s AS (SELECT * FROM {silver} x),
kept AS (
  SELECT collection, count(*) AS documents FROM kpi_collections
  WHERE collection NOT IN ('ventas_categoria', 'descuento_segmento', 'top_categorias', 'datos_completos')
  GROUP BY collection
)
SELECT * FROM kept
UNION ALL SELECT 'ventas_categoria', (SELECT count(*) FROM (SELECT DISTINCT Product_Category FROM s))
UNION ALL SELECT 'descuento_segmento', (SELECT count(*) FROM (SELECT DISTINCT Customer_Segment FROM s))
UNION ALL SELECT 'top_categorias', least(5, (SELECT count(*) FROM (SELECT DISTINCT Product_Category FROM s)))
UNION ALL SELECT 'datos_completos', least(1000, (SELECT count(*) FROM s))
