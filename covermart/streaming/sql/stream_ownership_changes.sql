WITH owned AS (
    SELECT cli_num, pol_num, issue_date, is_digital, coalesce(premium, 0) AS premium
    FROM (
        SELECT DISTINCT ON (pol_num, cli_num) pol_num, cli_num, rec_status
        FROM owner_link_changes
        WHERE cli_num IS NOT NULL AND rec_status IN ('A', 'D')
        ORDER BY change_id DESC, rec_status DESC
    )
    JOIN policy_facts USING (pol_num)
    WHERE rec_status = 'A' AND is_valid
)
SELECT a.cli_num, a.pol_num AS anchor_pol_num, u.pol_num AS upsell_pol_num,
    a.issue_date AS anchor_date, u.issue_date AS upsell_date, u.premium AS upsell_premium
FROM owned a
JOIN owned u ON u.cli_num = a.cli_num
WHERE a.is_digital AND NOT u.is_digital AND u.issue_date - a.issue_date BETWEEN 1 AND 180
