SELECT a.cli_num, a.pol_num AS anchor_pol_num, u.pol_num AS upsell_pol_num,
    a.issue_date AS anchor_date, u.issue_date AS upsell_date, u.premium AS upsell_premium
FROM purchase_history a
JOIN purchase_history u ON u.cli_num = a.cli_num
WHERE a.is_digital AND NOT u.is_digital AND u.issue_date - a.issue_date BETWEEN 1 AND 180
