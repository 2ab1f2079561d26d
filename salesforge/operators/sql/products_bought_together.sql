WITH items AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL),
held AS (SELECT l_partkey, count(*) AS orders FROM items GROUP BY l_partkey),
pairs AS (
  SELECT a.l_partkey AS part_a, b.l_partkey AS part_b, count(*) AS orders_together
  FROM items a JOIN items b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT part_a, part_b, pa.p_name AS name_a, pb.p_name AS name_b, orders_together, ha.orders AS orders_a, hb.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT l_orderkey) FROM items)::DOUBLE / (ha.orders::DOUBLE * hb.orders) AS lift
FROM pairs JOIN held ha ON ha.l_partkey = part_a JOIN held hb ON hb.l_partkey = part_b
LEFT JOIN part pa ON pa.p_partkey = part_a LEFT JOIN part pb ON pb.p_partkey = part_b
