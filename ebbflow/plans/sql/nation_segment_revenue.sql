-- Standard Q5 for 1994 by nation and normalized market segment.
SELECT n_name, upper(trim(c_mktsegment, ' ')) AS segment, CAST(round(sum(l_extendedprice * (1 - l_discount) * copies), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(copies) AS BIGINT) AS total_records
FROM customer_live
JOIN orders_live   ON o_custkey = c_custkey
JOIN lineitem_live ON l_orderkey = o_orderkey
JOIN supplier_live ON s_suppkey = l_suppkey AND s_nationkey = c_nationkey
JOIN nation_live   ON n_nationkey = s_nationkey
JOIN region_live   ON r_regionkey = n_regionkey
WHERE o_orderdate >= DATE '1994-01-01' AND o_orderdate < DATE '1995-01-01'
GROUP BY ALL
