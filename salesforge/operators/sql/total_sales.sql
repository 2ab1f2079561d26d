SELECT CAST(round(CAST(sum(CAST(Price * Units_Sold AS DECIMAL(38, 10))) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS Total_Ventas FROM {silver} s
