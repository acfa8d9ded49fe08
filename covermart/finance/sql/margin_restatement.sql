WITH newest AS (
    SELECT DISTINCT ON (plan_code, route) plan_code, route, margin
    FROM route_rates
    WHERE margin IS NOT NULL AND effective_date <= DATE '2023-12-31'
    ORDER BY effective_date DESC, margin DESC
)
SELECT plan_code_base AS plan_code, year(issue_date)::INTEGER AS issue_year, count(*) AS policies,
    coalesce(sum(b.nbv), 0)::DECIMAL(28, 2) AS booked_nbv,
    coalesce(sum(if(n.margin IS NULL, b.nbv, round(annual_premium * n.margin, 2))), 0)::DECIMAL(28, 2) AS restated_nbv,
    (restated_nbv - booked_nbv)::DECIMAL(28, 2) AS difference
FROM policy_facts
JOIN (SELECT pol_num, route, max(nbv) AS nbv FROM nbv_report_upsell GROUP BY ALL) b USING (pol_num)
LEFT JOIN newest n ON n.plan_code = plan_code_base AND n.route = b.route
WHERE is_valid AND issue_date IS NOT NULL AND plan_code_base IS NOT NULL
GROUP BY plan_code_base, issue_year
