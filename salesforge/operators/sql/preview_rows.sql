SELECT * FROM {silver} s
ORDER BY Date ASC NULLS FIRST, Product_Category ASC NULLS FIRST, Price ASC NULLS FIRST, Discount ASC NULLS FIRST,
         Customer_Segment ASC NULLS FIRST, Marketing_Spend ASC NULLS FIRST, Units_Sold ASC NULLS FIRST
LIMIT 5
