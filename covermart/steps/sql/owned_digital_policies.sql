-- Digital policies of any status and date, once per active owner link.
SELECT cli_num, pol_num, issue_date AS pol_iss_dt
FROM policy_facts
JOIN active_owner_links USING (pol_num)
WHERE is_digital
