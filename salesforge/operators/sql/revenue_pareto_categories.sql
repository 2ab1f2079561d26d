WITH c AS (SELECT Product_Category, sum(Price * Units_Sold) AS revenue FROM {silver} s GROUP BY 1),
w AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, Product_Category ASC) AS position,
         sum(revenue) OVER (ORDER BY revenue DESC, Product_Category ASC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(revenue) OVER () AS total
  FROM c
)
SELECT Product_Category, CAST(position AS INTEGER) AS position, revenue,
       CASE WHEN total = 0 THEN NULL ELSE 100 * run / total END AS cumulative_pct,
       coalesce(CASE WHEN total = 0 THEN NULL ELSE 100 * (run - revenue) / total END < 80, false) AS core
FROM w
