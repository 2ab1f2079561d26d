SELECT Date, Product_Category, Price, Discount, Customer_Segment, Marketing_Spend, Units_Sold,
       count(*) AS copies
FROM txn_bronze
GROUP BY ALL
HAVING count(*) > 1
