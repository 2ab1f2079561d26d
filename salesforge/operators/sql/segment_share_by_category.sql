WITH p AS (
  SELECT Product_Category, Customer_Segment, sum(Price * Units_Sold) AS revenue FROM {silver} s GROUP BY 1, 2
), t AS (SELECT Product_Category, sum(revenue) AS total FROM p GROUP BY 1)
SELECT p.Product_Category, p.Customer_Segment, p.revenue,
       CAST(round(CAST(CASE WHEN t.total = 0 THEN NULL ELSE 100 * p.revenue / t.total END AS DECIMAL(38, 10)), 2) AS DOUBLE) AS share_pct
FROM p JOIN t USING (Product_Category)
