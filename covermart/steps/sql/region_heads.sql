SELECT pol_num, loc_code, rh_code, rh_name FROM policy_facts LEFT JOIN locations ON loc_cd = loc_code
