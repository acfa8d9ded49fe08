WITH replaced AS (
    SELECT DISTINCT ON (old.cli_num, old.pol_num) old.cli_num, u.upsell_pol_num, old.premium AS lost
    FROM purchase_history old
    JOIN status_spells s ON s.pol_num = old.pol_num AND DATE '2023-12-31' BETWEEN change_dt AND last_dt
    JOIN upsell_single_touch u ON u.cli_num = old.cli_num AND u.issue_date > old.issue_date
    WHERE NOT old.is_digital AND NOT held AND abs(u.issue_date - change_dt) <= 180
    ORDER BY abs(u.issue_date - change_dt), u.issue_date, u.upsell_pol_num
)
SELECT cli_num, upsell_pol_num, premium, count(lost) AS replaced_policies,
    coalesce(sum(lost), 0)::DECIMAL(28, 2) AS replaced_premium,
    (premium - coalesce(sum(lost), 0))::DECIMAL(28, 2) AS net_premium
FROM upsell_single_touch
LEFT JOIN replaced USING (cli_num, upsell_pol_num)
GROUP BY cli_num, upsell_pol_num, premium
