-- Suppliers with at least 1% of live line copies.
SELECT l_suppkey, CAST(n AS BIGINT) AS line_copies, n / total AS share
FROM (SELECT l_suppkey, sum(copies) AS n, sum(sum(copies)) OVER () AS total
      FROM lineitem_live WHERE l_suppkey IS NOT NULL GROUP BY l_suppkey)
WHERE n >= 0.01 * total
