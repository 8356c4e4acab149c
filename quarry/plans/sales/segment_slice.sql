SELECT c.c_mktsegment, CAST(date_trunc('month', o.o_orderdate) AS DATE) AS month,
       sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue,
       count(DISTINCT o.o_orderkey) AS orders, count(DISTINCT c.c_custkey) AS customers
FROM lineitem l
JOIN orders o ON o.o_orderkey = l.l_orderkey
JOIN customer c ON c.c_custkey = o.o_custkey
JOIN nation n ON n.n_nationkey = c.c_nationkey
JOIN region r ON r.r_regionkey = n.n_regionkey
WHERE o.o_orderdate IS NOT NULL AND r.r_name IN ('AMERICA', 'EUROPE')
  AND CAST(o.o_orderdate AS DATE) BETWEEN DATE '1994-01-01' AND DATE '1997-12-31'
GROUP BY c.c_mktsegment, CAST(date_trunc('month', o.o_orderdate) AS DATE)
