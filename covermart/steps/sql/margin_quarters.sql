SELECT pol_num, pol_iss_dt, margin_qtr FROM policy_facts
