SELECT CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month,
       count(*) AS transactions, CAST(round(CAST(sum(CAST(Price * Units_Sold AS DECIMAL(38, 10))) / count(*) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS Ticket_Promedio
FROM {silver} s
GROUP BY 1, 2
