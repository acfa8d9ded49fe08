WITH rated AS (
    SELECT pol_num, margin_qtr, mart_route AS route, annual_premium,
        if(mart_route = 'mi', -1.34041044648343, r.margin)::DECIMAL(16, 14) AS margin
    FROM policy_facts
    JOIN margin_routing USING (pol_num)
    LEFT JOIN route_rates r
        ON r.plan_code = plan_code_base AND r.effective_qtr = margin_qtr AND r.route = mart_route
)
SELECT * EXCLUDE (annual_premium), round(annual_premium * margin, 2)::DECIMAL(28, 2) AS nbv FROM rated
