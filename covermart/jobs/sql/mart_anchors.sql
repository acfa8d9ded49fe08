SELECT DISTINCT v.source, v.api_import_time::DATE AS api_import_time, o.cli_num, p.pol_num,
    p.agt_code, c.agent_tier, c.agent_location_code, v.batch_trxn_dt, p.premium AS batch_trxn_amt,
    v.marketplace_order_id, p.plan_code_base, p.vers_num_base, p.dist_chnl_cd,
    p.issue_date AS pol_iss_dt, p.pol_eff_dt, p.pol_stat_cd, v.case_status, c.agent_code_level_6,
    c.agent_name_level_6, coalesce(v.case_count, 1) AS case_count,
    last_day(p.issue_date) AS reporting_date, v.nbv
FROM policy_facts p
JOIN policy_owners o USING (pol_num)
JOIN mart_feed_values v USING (pol_num)
JOIN policy_agent_context c USING (pol_num)
WHERE p.issue_date >= DATE '2022-01-01' AND left(p.plan_code_base, 3) IN ('FDB', 'BIC', 'PN0')
