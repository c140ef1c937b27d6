-- Inner join of customers and purchases on the customer id.
SELECT s.cust_id, s.name, p.trans_id, p.total
FROM shoppers s JOIN purchases p ON p.cust_id = s.cust_id
