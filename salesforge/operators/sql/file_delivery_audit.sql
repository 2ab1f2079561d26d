WITH u AS (SELECT DISTINCT file_name, arrived_at, line_no, line FROM txn_csv_lines),
d AS (
  SELECT file_name, arrived_at,
         count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> '') AS data_lines
  FROM u GROUP BY 1, 2
)
SELECT file_name, count(*) AS deliveries, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       CAST(arg_min(data_lines, arrived_at) AS BIGINT) AS data_lines,
       CAST(date_diff('day', CAST(strptime(regexp_extract(file_name, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE),
                      CAST(timezone('UTC', min(arrived_at)) AS DATE)) AS INTEGER) AS lateness_days
FROM d
GROUP BY 1
