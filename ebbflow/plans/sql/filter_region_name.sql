-- The live region named exactly AMERICA.
SELECT r_regionkey, r_name FROM region_live WHERE r_name = 'AMERICA'
