SELECT a.source, a.api_import_time, a.cli_num, a.pol_num, a.agt_code AS agent_code, a.agent_tier,
    a.agent_location_code, a.batch_trxn_dt, a.batch_trxn_amt, a.marketplace_order_id,
    a.plan_code_base AS plan_code, a.vers_num_base AS vers_num, a.pol_iss_dt,
    a.pol_eff_dt AS policy_effective_date, a.pol_stat_cd AS policy_status_code, a.case_status,
    a.agent_code_level_6, a.case_count, a.reporting_date, u.pol_num AS cc_upsell,
    u.pol_iss_dt AS iss_dt_upsell, coalesce(u.ape_upsell, 0) AS ape_upsell,
    if(f.frst_iss_dt < a.pol_iss_dt, 'N', 'Y') AS new_ind, a.nbv,
    coalesce(u.nbv_upsell, 0) AS nbv_upsell
FROM report_anchors a
LEFT JOIN first_purchase f ON f.po_num = a.cli_num
LEFT JOIN report_upsell_candidates u
    ON u.cli_num = a.cli_num AND u.pol_iss_dt - a.pol_iss_dt BETWEEN 1 AND 180
