SELECT * FROM customer_holdings WHERE tot_ape BETWEEN 20000 AND 64999.99
