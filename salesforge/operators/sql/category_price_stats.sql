SELECT Product_Category, min(Price) AS min_price, max(Price) AS max_price, avg(Price) AS avg_price,
       stddev_samp(Price) AS stddev_price, count(*) AS rows
FROM {silver} s
GROUP BY 1
