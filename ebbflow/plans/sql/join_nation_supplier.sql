-- Live suppliers with their live nation and region.
SELECT s_suppkey, s_nationkey, n_name, r_name
FROM supplier_live JOIN nation_live ON s_nationkey = n_nationkey
JOIN region_live ON n_regionkey = r_regionkey
