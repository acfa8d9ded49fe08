-- Policies with the derived fields that the other statements share.
SELECT p.*, a.loc_code, m.annual_premium, m.ape_upsell,
    round(m.annual_premium, 2)::DECIMAL(28, 2) AS premium,
    p.pol_iss_dt::DATE AS issue_date,
    year(p.pol_iss_dt - INTERVAL 6 MONTH) || ' Q' || quarter(p.pol_iss_dt - INTERVAL 6 MONTH) AS margin_qtr,
    p.plan_code_base IN ('FDB01', 'BIC01', 'BIC02', 'BIC03', 'BIC04', 'PN001') AS is_digital,
    p.pol_stat_cd NOT IN ('8', 'A', 'N', 'R', 'X') AS is_valid,
    p.pol_stat_cd IN ('1', '2', '3', '5') AS is_held,
    coalesce(c.route, 'other_channel') AS channel_route
FROM policies p
JOIN policy_premiums m USING (pol_num)
LEFT JOIN agents a ON a.agt_code = p.wa_cd_1
LEFT JOIN channel_routes c ON c.channel = p.dist_chnl_cd
