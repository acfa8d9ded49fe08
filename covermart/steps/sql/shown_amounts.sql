SELECT pol_num, premium AS mart_amount, round(annual_premium)::DECIMAL(28, 0) AS report_amount
FROM policy_facts
