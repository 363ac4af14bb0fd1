-- Live line items with their copies.
SELECT * FROM lineitem_live
