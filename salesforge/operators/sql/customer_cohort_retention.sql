WITH months AS (
  SELECT DISTINCT o_custkey, date_trunc('month', o_orderdate)::DATE AS month FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY o_custkey) AS cohort_month FROM months),
sizes AS (SELECT cohort_month, count(DISTINCT o_custkey) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size, count(*) AS active_customers,
       100.0::DOUBLE * count(*) / cohort_size AS retention_pct
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
