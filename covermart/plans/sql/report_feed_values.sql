-- Each policy with each of its feed rows, rates and plan rows, valued as the report values digital sales.
WITH routed AS (
    SELECT p.pol_num, p.plan_code_base, p.issue_date, p.annual_premium, s.* EXCLUDE (pol_num),
        CASE WHEN s.agent_location_code IS NULL OR p.channel_route = 'agency' THEN p.channel_route
            ELSE coalesce(b.route, 'other_channel') END AS route
    FROM policy_facts p
    LEFT JOIN submissions s ON s.pol_num = p.pol_num
    LEFT JOIN location_routes b ON b.prefix = left(s.agent_location_code, 3)
), rated AS (
    SELECT v.*, r.effective_date,
        if(v.route = 'mi', -1.34, coalesce(r.margin, d.margin))::DECIMAL(16, 14) AS margin
    FROM routed v
    LEFT JOIN rates_by_issue_date r
        ON r.plan_code = v.plan_code_base AND r.issue_date = v.issue_date AND r.route = v.route
    LEFT JOIN route_defaults d ON d.plan_code = v.plan_code_base AND d.route = v.route
)
SELECT *, round(annual_premium * margin, 2)::DECIMAL(28, 2) AS nbv FROM rated
