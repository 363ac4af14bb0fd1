-- raw
-- Every line-item change row with its exact discounted price.
SELECT seq, op, l_orderkey, l_linenumber,
       CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(21,4)) AS revenue
FROM lineitem_changes
