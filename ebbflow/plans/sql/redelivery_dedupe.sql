-- raw
-- Each log position of the line-item log once, with its number of copies.
SELECT seq, any_value(op) AS op, CAST(count(*) AS BIGINT) AS copies FROM lineitem_changes GROUP BY seq
