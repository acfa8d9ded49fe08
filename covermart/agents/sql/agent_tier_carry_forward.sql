SELECT DISTINCT ON (p.pol_num) p.pol_num, coalesce(s.agent_tier, 'Unknown') AS agent_tier,
    s.monthend_dt AS tier_dt,
    date_diff('month', s.monthend_dt, p.pol_iss_dt::DATE)::INTEGER AS months_stale
FROM policies p
LEFT JOIN (SELECT * FROM agent_scorecard WHERE agent_tier IS NOT NULL) s
    ON s.agt_code = p.agt_code AND s.monthend_dt <= last_day(p.pol_iss_dt)
ORDER BY s.monthend_dt DESC, s.agent_tier
