SELECT count(*) AS total_transacciones, CAST(sum(Units_Sold) AS BIGINT) AS total_unidades,
       avg(Price) AS precio_promedio_general, avg(Discount) AS descuento_promedio_general
FROM {silver} s
