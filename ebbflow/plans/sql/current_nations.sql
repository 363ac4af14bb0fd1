-- The current nation table.
SELECT seq, n_nationkey, n_name, n_regionkey, n_comment FROM nation_live
