WITH items AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL),
links AS (
  SELECT a.l_partkey AS has, b.l_partkey AS other, count(*) AS strength
  FROM items a JOIN items b ON a.l_orderkey = b.l_orderkey AND a.l_partkey <> b.l_partkey
  GROUP BY ALL HAVING count(*) >= 2
),
owned AS (SELECT DISTINCT o_custkey, l_partkey FROM orders JOIN items ON o_orderkey = l_orderkey WHERE o_custkey IS NOT NULL),
scores AS (SELECT o_custkey, other, sum(strength)::BIGINT AS score FROM owned JOIN links ON has = l_partkey GROUP BY ALL)
SELECT o_custkey, row_number() OVER (PARTITION BY o_custkey ORDER BY score DESC, other)::INTEGER AS rank, other AS l_partkey, score
FROM scores WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.o_custkey = scores.o_custkey AND o.l_partkey = other)
QUALIFY rank <= 5
