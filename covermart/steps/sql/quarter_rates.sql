SELECT p.pol_num, p.margin_qtr, r.* EXCLUDE (plan_code, effective_date)
FROM policy_facts p
LEFT JOIN margin_history r ON r.plan_code = p.plan_code_base AND r.effective_qtr = p.margin_qtr
