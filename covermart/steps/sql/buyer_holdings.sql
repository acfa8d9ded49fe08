SELECT s.*, no_pols, tot_ape FROM owned_digital_policies s LEFT JOIN customer_holdings ON po_num = cli_num
