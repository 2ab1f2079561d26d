SELECT CASE WHEN regexp_full_match(Date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN CAST(try_strptime(Date, '%d-%m-%Y') AS DATE) END AS Date,
       trim(replace(upper(Product_Category), 'ẞ', 'SS'), ' ') AS Product_Category,
       CASE WHEN Price < 0 THEN 0 ELSE Price END AS Price,
       CASE WHEN Discount < 0 THEN 0 WHEN Discount > 100 THEN 100 ELSE Discount END AS Discount,
       trim(replace(upper(Customer_Segment), 'ẞ', 'SS'), ' ') AS Customer_Segment,
       Marketing_Spend,
       CASE WHEN Units_Sold < 0 THEN 0 ELSE Units_Sold END AS Units_Sold
FROM {deduplicated}
