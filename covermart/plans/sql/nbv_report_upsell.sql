SELECT pol_num, effective_date, route, chosen AS margin,
    round(annual_premium * chosen, 2)::DECIMAL(28, 2) AS nbv
FROM report_upsell_margins
