SELECT po_num, no_pols FROM customer_holdings
