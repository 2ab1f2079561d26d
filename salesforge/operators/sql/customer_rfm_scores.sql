WITH totals AS (
  SELECT o_custkey, max(o_orderdate::DATE) AS last_day, count(*) AS num_orders,
         CAST(round(sum(CASE WHEN o_totalprice IS NULL OR isnan(o_totalprice) THEN 0 ELSE CAST(o_totalprice AS DECIMAL(38, 10)) END), 2) AS DOUBLE) AS total_spent
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY o_custkey
)
SELECT o_custkey, date_diff('day', last_day, max(last_day) OVER ())::INTEGER AS recency_days, num_orders, total_spent,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY num_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM totals
