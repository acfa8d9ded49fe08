SELECT pol_num, wa_cd_1, dist_chnl_cd FROM policy_facts WHERE loc_code IS NULL
