-- Live nations with their live region.
SELECT n_nationkey, n_name, n_regionkey, r_name
FROM nation_live JOIN region_live ON n_regionkey = r_regionkey
