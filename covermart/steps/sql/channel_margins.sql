SELECT pol_num, dist_chnl_cd, loc_code, route, margin FROM policy_facts JOIN nbv_mart_upsell USING (pol_num)
