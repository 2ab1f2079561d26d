SELECT c.position, c.column_name, c.data_type, n.row_count, 7 AS column_count
FROM (VALUES (1, 'Date', 'string'), (2, 'Product_Category', 'string'), (3, 'Price', 'double'),
             (4, 'Discount', 'double'), (5, 'Customer_Segment', 'string'), (6, 'Marketing_Spend', 'double'),
             (7, 'Units_Sold', 'int')) AS c(position, column_name, data_type)
CROSS JOIN (SELECT count(*) AS row_count FROM txn_bronze) AS n
ORDER BY c.position
