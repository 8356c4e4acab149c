SELECT p.p_brand, n.n_name, sum(l.l_quantity) AS quantity,
       sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue, avg(l.l_discount) AS avg_discount,
       count(DISTINCT l.l_orderkey) AS orders
FROM lineitem l
JOIN part p ON p.p_partkey = l.l_partkey
JOIN supplier s ON s.s_suppkey = l.l_suppkey
JOIN nation n ON n.n_nationkey = s.s_nationkey
WHERE l.l_orderkey IN (SELECT o_orderkey FROM orders)
GROUP BY p.p_brand, n.n_name
ORDER BY revenue DESC NULLS LAST, p.p_brand ASC NULLS FIRST, n.n_name ASC NULLS FIRST
