SELECT s.plan_code, day(start_date) = month(start_date) AS on_campaign_day, count(*) AS buyers,
    count(*) / count(DISTINCT start_date) AS buyers_per_day,
    count(*) FILTER (p.is_held) / count(*) AS held_rate,
    count(*) FILTER (days_to_upsell <= 180) / count(*) AS upsell_rate,
    sum(upsell_premium) / count(*) AS upsell_premium_per_buyer
FROM buyer_starts s
JOIN policy_facts p ON p.pol_num = s.start_pol_num
WHERE start_date <= DATE '2023-07-04'
GROUP BY ALL
