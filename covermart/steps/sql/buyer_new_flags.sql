SELECT s.*, frst_iss_dt, if(frst_iss_dt < pol_iss_dt, 'N', 'Y') AS new_ind
FROM owned_digital_policies s
LEFT JOIN first_purchase ON po_num = cli_num
