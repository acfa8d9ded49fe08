WITH matches AS (
    SELECT p.pol_num, r.* EXCLUDE (plan_code, effective_qtr)
    FROM policy_facts p
    JOIN margin_history r ON r.plan_code = p.plan_code_base
    SEMI JOIN rates_by_issue_date e
        ON e.plan_code = r.plan_code AND e.effective_date = r.effective_date AND e.issue_date = p.issue_date
)
SELECT * FROM (SELECT pol_num FROM policies) LEFT JOIN matches USING (pol_num)
