SELECT r.r_name, CAST(year(o.o_orderdate) AS INTEGER) AS order_year,
       sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue,
       count(DISTINCT o.o_orderkey) AS orders, count(*) AS lines
FROM lineitem l
JOIN orders o ON o.o_orderkey = l.l_orderkey
JOIN customer c ON c.c_custkey = o.o_custkey
JOIN nation n ON n.n_nationkey = c.c_nationkey
JOIN region r ON r.r_regionkey = n.n_regionkey
WHERE o.o_orderdate IS NOT NULL
GROUP BY r.r_name, year(o.o_orderdate)
