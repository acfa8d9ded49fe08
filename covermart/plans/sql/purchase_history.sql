SELECT cli_num, pol_num, plan_code_base AS plan_code, issue_date, is_digital,
    coalesce(p.premium, 0) AS premium,
    row_number() OVER in_order AS purchase_no,
    (issue_date - lag(issue_date) OVER in_order)::INTEGER AS days_since_previous,
    (sum(coalesce(p.premium, 0)) OVER in_order)::DECIMAL(28, 2) AS running_premium
FROM policy_facts p
JOIN (SELECT DISTINCT * FROM active_owner_links) USING (pol_num)
WHERE is_valid AND plan_code_base IS NOT NULL AND issue_date IS NOT NULL
WINDOW in_order AS (PARTITION BY cli_num ORDER BY issue_date, pol_num)
