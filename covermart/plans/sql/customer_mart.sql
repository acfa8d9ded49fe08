SELECT a.source, a.api_import_time, a.cli_num, c.sex_code AS gender, c.cur_age AS age_curr,
    v.vip_cat, c.city, v.tenure, v.tot_ape, coalesce(g.agt_ind, 'N') AS agent_ind, a.pol_num,
    a.agt_code AS agent_code, a.agent_tier, a.agent_location_code, a.batch_trxn_dt,
    a.batch_trxn_amt, a.nbv, a.marketplace_order_id, a.plan_code_base AS plan_code,
    a.vers_num_base AS vers_num, a.pol_iss_dt, a.pol_eff_dt AS policy_effective_date,
    a.pol_stat_cd AS policy_status_code, a.case_status, a.agent_code_level_6, a.agent_name_level_6,
    a.case_count, a.reporting_date, v.no_pols, u.pol_num AS cc_upsell,
    u.plan_code_base AS cc_plancode, u.nbv_factor_group AS cc_productgroup,
    u.pol_iss_dt AS iss_dt_upsell, coalesce(u.ape_upsell, 0) AS ape_upsell,
    if(f.frst_iss_dt < a.pol_iss_dt, 'N', 'Y') AS new_ind, coalesce(u.nbv_upsell, 0) AS nbv_upsell
FROM mart_anchors a
JOIN customers c USING (cli_num)
JOIN vip_segment v USING (cli_num)
LEFT JOIN agent_customers g USING (cli_num)
LEFT JOIN first_purchase f ON f.po_num = a.cli_num
LEFT JOIN mart_upsell_candidates u
    ON u.cli_num = a.cli_num AND u.pol_iss_dt - a.pol_iss_dt BETWEEN 1 AND 180
