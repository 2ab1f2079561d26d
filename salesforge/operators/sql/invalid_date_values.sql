SELECT Date, count(*) AS rows
FROM txn_bronze
WHERE Date IS NOT NULL
  AND NOT coalesce(regexp_full_match(Date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                   AND try_strptime(Date, '%d-%m-%Y') IS NOT NULL, false)
GROUP BY Date
