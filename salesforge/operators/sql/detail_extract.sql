WITH d AS (SELECT *, Price * Units_Sold AS Total_Sales FROM {silver} s)
SELECT strftime(Date, '%Y-%m-%d') AS Date, Product_Category, Price, Discount, Customer_Segment, Marketing_Spend,
       Units_Sold, Total_Sales
FROM d
ORDER BY d.Date ASC NULLS FIRST, Product_Category ASC NULLS FIRST, Price ASC NULLS FIRST, Discount ASC NULLS FIRST,
         Customer_Segment ASC NULLS FIRST, Marketing_Spend ASC NULLS FIRST, Units_Sold ASC NULLS FIRST,
         Total_Sales ASC NULLS FIRST
LIMIT 1000
