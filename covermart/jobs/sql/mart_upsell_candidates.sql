SELECT o.cli_num, p.pol_num, p.plan_code_base, g.nbv_factor_group, p.issue_date AS pol_iss_dt,
    p.agt_code, p.ape_upsell, v.nbv AS nbv_upsell
FROM policy_facts p
JOIN policy_owners o USING (pol_num)
JOIN nbv_mart_upsell v USING (pol_num)
JOIN product_groups g USING (pol_num)
WHERE p.is_valid AND NOT p.is_digital
