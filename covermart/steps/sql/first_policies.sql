SELECT po_num, pol_num, frst_iss_dt FROM policy_snapshot JOIN first_purchase USING (po_num, frst_iss_dt)
