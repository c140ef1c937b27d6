-- Every purchase with its customer's name.
SELECT p.trans_id, p.cust_id, s.name, p.total
FROM purchases p LEFT JOIN shoppers s ON s.cust_id = p.cust_id
