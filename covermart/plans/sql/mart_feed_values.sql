-- Each policy with each of its feed rows and lagged rates, valued as the mart values digital sales.
WITH routed AS (
    SELECT p.pol_num, p.plan_code_base, p.margin_qtr, s.* EXCLUDE (pol_num),
        s.pol_num IS NOT NULL AS is_fed,
        CASE WHEN p.loc_code IS NULL OR p.dist_chnl_cd = '*' THEN p.channel_route
            ELSE coalesce(b.route, 'other_channel') END AS route
    FROM policy_facts p
    LEFT JOIN submissions s ON s.pol_num = p.pol_num
    LEFT JOIN location_routes b ON b.prefix = left(s.agent_location_code, 3)
), rated AS (
    SELECT v.*, if(v.route = 'mi', -1.34, r.margin)::DECIMAL(16, 14) AS margin
    FROM routed v
    LEFT JOIN route_rates r
        ON r.plan_code = v.plan_code_base AND r.effective_qtr = v.margin_qtr AND r.route = v.route
)
SELECT *, round(batch_trxn_amt::DECIMAL(20, 2) * margin, 2)::DECIMAL(28, 2) AS nbv FROM rated
