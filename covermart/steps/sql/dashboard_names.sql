SELECT pol_num, agt_code AS agent_code, plan_code_base AS plan_code, vers_num_base AS vers_num,
    pol_eff_dt AS policy_effective_date, pol_stat_cd AS policy_status_code
FROM policies
