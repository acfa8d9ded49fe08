SELECT pol_num, pmt_mode, round(ape_upsell - 1000 * annual_premium, 2)::DECIMAL(28, 2) AS formula_gap
FROM policy_facts
