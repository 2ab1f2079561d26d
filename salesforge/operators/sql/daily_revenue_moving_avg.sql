WITH d AS (
  SELECT Date, sum(Price * Units_Sold) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units, count(*) AS transactions
  FROM {silver} s WHERE Date IS NOT NULL GROUP BY Date
)
SELECT a.Date, a.revenue, a.units, a.transactions,
       (SELECT sum(b.revenue) FROM d b WHERE b.Date BETWEEN a.Date - 6 AND a.Date) / 7.0 AS revenue_7d_avg
FROM d a
