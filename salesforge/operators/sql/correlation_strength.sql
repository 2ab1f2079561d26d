WITH r AS (
  SELECT CASE WHEN count(*) < 2 OR var_pop(Marketing_Spend) = 0 OR var_pop(Units_Sold) = 0 THEN NULL
              ELSE corr(Marketing_Spend, Units_Sold) END AS r
  FROM {silver} s
)
SELECT CAST(round(CAST(r AS DECIMAL(38, 10)), 4) AS DOUBLE) AS correlation,
       CASE WHEN r > 0.5 THEN 'Fuerte correlación positiva'
            WHEN r > 0.3 THEN 'Correlación positiva moderada'
            WHEN r > 0 THEN 'Correlación positiva débil'
            WHEN r < 0 THEN 'Correlación negativa'
            ELSE 'Sin correlación' END AS label
FROM r
