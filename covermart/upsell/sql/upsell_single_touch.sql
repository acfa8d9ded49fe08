SELECT cli_num, upsell_pol_num, upsell_date AS issue_date, upsell_premium AS premium,
    count(*) AS touches,
    first(anchor_pol_num ORDER BY anchor_date, anchor_pol_num) AS first_touch_pol_num,
    last(anchor_pol_num ORDER BY anchor_date, anchor_pol_num) AS last_touch_pol_num,
    min(upsell_date - anchor_date)::INTEGER AS days_since_last_touch
FROM stream_upsell_matches
GROUP BY ALL
