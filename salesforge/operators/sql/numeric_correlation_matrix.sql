WITH s AS (SELECT * FROM {silver} x)
SELECT 'Price' AS x, 'Discount' AS y, CASE WHEN count(*) < 2 OR var_pop(Price) = 0 OR var_pop(Discount) = 0 THEN NULL ELSE corr(Price, Discount) END AS r FROM s
UNION ALL
SELECT 'Price', 'Marketing_Spend', CASE WHEN count(*) < 2 OR var_pop(Price) = 0 OR var_pop(Marketing_Spend) = 0 THEN NULL ELSE corr(Price, Marketing_Spend) END FROM s
UNION ALL
SELECT 'Price', 'Units_Sold', CASE WHEN count(*) < 2 OR var_pop(Price) = 0 OR var_pop(Units_Sold) = 0 THEN NULL ELSE corr(Price, Units_Sold) END FROM s
UNION ALL
SELECT 'Discount', 'Marketing_Spend', CASE WHEN count(*) < 2 OR var_pop(Discount) = 0 OR var_pop(Marketing_Spend) = 0 THEN NULL ELSE corr(Discount, Marketing_Spend) END FROM s
UNION ALL
SELECT 'Discount', 'Units_Sold', CASE WHEN count(*) < 2 OR var_pop(Discount) = 0 OR var_pop(Units_Sold) = 0 THEN NULL ELSE corr(Discount, Units_Sold) END FROM s
UNION ALL
SELECT 'Marketing_Spend', 'Units_Sold', CASE WHEN count(*) < 2 OR var_pop(Marketing_Spend) = 0 OR var_pop(Units_Sold) = 0 THEN NULL ELSE corr(Marketing_Spend, Units_Sold) END FROM s
