-- Each digital buyer's first digital purchase, and the non-digital premium of the 180 days after it.
SELECT s.cli_num, s.plan_code, s.pol_num AS start_pol_num, s.issue_date AS start_date,
    min(u.issue_date - s.issue_date) AS days_to_upsell,
    coalesce(sum(u.premium) FILTER (u.issue_date - s.issue_date <= 180), 0) AS upsell_premium
FROM (SELECT DISTINCT ON (cli_num) * FROM purchase_history WHERE is_digital ORDER BY purchase_no) s
LEFT JOIN purchase_history u
    ON u.cli_num = s.cli_num AND NOT u.is_digital AND u.issue_date > s.issue_date
GROUP BY ALL
