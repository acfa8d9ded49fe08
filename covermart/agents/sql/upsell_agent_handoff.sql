SELECT last_day(t.issue_date) AS upsell_month,
    CASE WHEN sale.agt_code IS NULL OR upsell.wa_cd_1 IS NULL THEN 'unknown'
        WHEN sale.agt_code = upsell.wa_cd_1 THEN 'same_agent'
        WHEN nullif(servicer.loc_code, '') = writer.loc_code THEN 'same_location'
        ELSE 'elsewhere' END AS handoff,
    count(*) AS upsells, sum(t.premium)::DECIMAL(28, 2) AS premium,
    avg(t.days_since_last_touch) AS mean_days
FROM upsell_single_touch t
JOIN policies sale ON sale.pol_num = t.last_touch_pol_num
JOIN policies upsell ON upsell.pol_num = t.upsell_pol_num
LEFT JOIN agents servicer ON servicer.agt_code = sale.agt_code
LEFT JOIN agents writer ON writer.agt_code = upsell.wa_cd_1
GROUP BY ALL
