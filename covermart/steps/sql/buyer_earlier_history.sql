SELECT s.*, frst_iss_dt
FROM owned_digital_policies s
LEFT JOIN first_purchase ON po_num = cli_num AND frst_iss_dt < pol_iss_dt
