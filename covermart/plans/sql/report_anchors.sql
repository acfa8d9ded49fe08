SELECT DISTINCT v.source, v.api_import_time::DATE AS api_import_time, o.cli_num, p.pol_num,
    p.agt_code, t.agent_tier, v.agent_location_code, v.batch_trxn_dt,
    round(p.annual_premium)::DECIMAL(28, 0) AS batch_trxn_amt, v.marketplace_order_id,
    p.plan_code_base, p.vers_num_base, p.dist_chnl_cd, p.issue_date AS pol_iss_dt, p.pol_eff_dt,
    p.pol_stat_cd, v.case_status, v.agent_code_level_6, coalesce(v.case_count, 1) AS case_count,
    v.nbv, v.reporting_date
FROM policy_facts p
JOIN active_owner_links o USING (pol_num)
JOIN report_feed_values v USING (pol_num)
JOIN issue_month_tiers t USING (pol_num)
WHERE p.is_digital AND p.is_valid AND p.issue_date >= DATE '2021-01-01'
