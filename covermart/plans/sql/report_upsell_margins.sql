-- Each policy with each of its rates in effect and plan rows, routed by the writing agent.
SELECT p.pol_num, r.effective_date, m.report_route AS route, p.annual_premium,
    if(m.report_route = 'mi', -1.34, r.margin)::DECIMAL(16, 14) AS dated_margin,
    if(m.report_route = 'mi', -1.34, d.margin)::DECIMAL(16, 14) AS default_margin,
    coalesce(dated_margin, default_margin) AS chosen
FROM policy_facts p
JOIN margin_routing m USING (pol_num)
LEFT JOIN rates_by_issue_date r
    ON r.plan_code = p.plan_code_base AND r.issue_date = p.issue_date AND r.route = m.report_route
LEFT JOIN route_defaults d ON d.plan_code = p.plan_code_base AND d.route = m.report_route
