SELECT CAST(round(CAST(CASE WHEN count(*) < 2 OR var_pop(Marketing_Spend) = 0 OR var_pop(Units_Sold) = 0 THEN NULL
                  ELSE corr(Marketing_Spend, Units_Sold) END AS DECIMAL(38, 10)), 4) AS DOUBLE) AS correlation
FROM {silver} s
