WITH non_empty AS (
  SELECT * FROM txn_bronze
  WHERE NOT (Date IS NULL AND Product_Category IS NULL AND Price IS NULL AND Discount IS NULL
             AND Customer_Segment IS NULL AND Marketing_Spend IS NULL AND Units_Sold IS NULL)
), means AS (
  SELECT avg(CASE WHEN NOT isnan(Price) THEN Price END) AS mp,
         avg(CASE WHEN NOT isnan(Discount) THEN Discount END) AS md,
         avg(CASE WHEN NOT isnan(Marketing_Spend) THEN Marketing_Spend END) AS ms,
         avg(Units_Sold) AS mu
  FROM non_empty
), filled AS (
  SELECT coalesce(Date, 'Desconocido') AS Date,
         coalesce(Product_Category, 'Desconocido') AS Product_Category,
         CASE WHEN Price IS NULL OR isnan(Price) THEN coalesce(mp, 0) ELSE Price END AS Price,
         CASE WHEN Discount IS NULL OR isnan(Discount) THEN coalesce(md, 0) ELSE Discount END AS Discount,
         coalesce(Customer_Segment, 'Desconocido') AS Customer_Segment,
         CASE WHEN Marketing_Spend IS NULL OR isnan(Marketing_Spend) THEN coalesce(ms, 0)
              ELSE Marketing_Spend END AS Marketing_Spend,
         CASE WHEN Units_Sold IS NULL THEN CAST(trunc(coalesce(mu, 0)) AS INTEGER) ELSE Units_Sold END AS Units_Sold
  FROM non_empty CROSS JOIN means
)
SELECT DISTINCT * FROM filled
