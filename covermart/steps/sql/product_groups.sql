SELECT pol_num, plan_code_base, nbv_factor_group FROM policies LEFT JOIN plan_map ON plan_code = plan_code_base
