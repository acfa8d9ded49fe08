SELECT pol_num, agent_tier, loc_code AS agent_location_code,
    rh_code AS agent_code_level_6, rh_name AS agent_name_level_6
FROM issue_month_tiers
JOIN region_heads USING (pol_num)
