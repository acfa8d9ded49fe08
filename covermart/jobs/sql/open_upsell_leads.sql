WITH known AS (SELECT * FROM purchase_history WHERE issue_date <= DATE '2023-12-31')
SELECT s.cli_num, s.pol_num, s.plan_code, s.issue_date, p.agt_code,
    (180 - (DATE '2023-12-31' - s.issue_date))::INTEGER AS days_left, v.vip_cat
FROM (SELECT DISTINCT ON (cli_num) * FROM known WHERE is_digital ORDER BY purchase_no DESC) s
JOIN policies p USING (pol_num)
JOIN vip_segment v USING (cli_num)
WHERE days_left > 0 AND NOT EXISTS (
    SELECT 1 FROM known u WHERE u.cli_num = s.cli_num AND NOT u.is_digital AND u.issue_date > s.issue_date
)
