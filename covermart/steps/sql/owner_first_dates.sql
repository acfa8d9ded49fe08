SELECT * FROM first_purchase
