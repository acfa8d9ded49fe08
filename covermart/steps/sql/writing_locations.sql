SELECT pol_num, wa_cd_1, loc_code FROM policy_facts
