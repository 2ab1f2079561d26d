SELECT CAST(round(CAST(sum(CAST(Price * Units_Sold AS DECIMAL(38, 10))) / nullif(count(*), 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS Ticket_Promedio FROM {silver} s
