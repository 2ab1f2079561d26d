SELECT *, Price * Units_Sold AS Total_Sales FROM {silver} s
