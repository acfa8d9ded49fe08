SELECT p.pol_num, p.agt_code, coalesce(s.agent_tier, 'Unknown') AS agent_tier
FROM policies p
LEFT JOIN agent_scorecard s ON s.agt_code = p.agt_code AND s.monthend_dt = last_day(p.pol_iss_dt)
