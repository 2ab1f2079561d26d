SELECT 'ecommerce_db' AS database, t AS table_name
FROM (VALUES ('ventas_silver'), ('ventas_categoria_gold'), ('descuentos_segmento_gold'), ('top_categorias_gold')) v(t)
