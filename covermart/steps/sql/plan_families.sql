SELECT pol_num, plan_code_base, left(plan_code_base, 3) AS plan_family FROM policies
