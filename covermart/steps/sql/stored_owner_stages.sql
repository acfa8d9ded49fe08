SELECT * FROM first_purchase LEFT JOIN customer_holdings USING (po_num)
