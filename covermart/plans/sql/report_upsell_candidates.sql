SELECT o.cli_num, p.pol_num, p.issue_date AS pol_iss_dt, p.agt_code, p.ape_upsell, v.nbv AS nbv_upsell
FROM policy_facts p
JOIN active_owner_links o USING (pol_num)
JOIN nbv_report_upsell v USING (pol_num)
WHERE p.is_valid AND NOT p.is_digital
