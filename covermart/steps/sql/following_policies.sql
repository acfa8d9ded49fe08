SELECT s.*, u.pol_num AS later_pol_num, u.issue_date AS later_dt
FROM owned_digital_policies s
LEFT JOIN (
    SELECT * FROM policy_facts JOIN active_owner_links USING (pol_num) WHERE is_valid AND NOT is_digital
) u ON u.cli_num = s.cli_num AND u.issue_date BETWEEN s.pol_iss_dt + 1 AND s.pol_iss_dt + 180
