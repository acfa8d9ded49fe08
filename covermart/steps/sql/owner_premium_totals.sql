SELECT po_num, tot_ape FROM customer_holdings
