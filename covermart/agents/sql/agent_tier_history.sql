WITH monthly AS (
    SELECT agt_code, monthend_dt, min(agent_tier) AS agent_tier
    FROM agent_scorecard
    WHERE agent_tier IS NOT NULL AND monthend_dt = last_day(monthend_dt)
    GROUP BY ALL
), islands AS (
    SELECT *, 12 * year(monthend_dt) + month(monthend_dt)
        - row_number() OVER (PARTITION BY agt_code, agent_tier ORDER BY monthend_dt) AS island
    FROM monthly
)
SELECT agt_code, min(monthend_dt) AS from_month, max(monthend_dt) AS to_month, agent_tier,
    count(*)::INTEGER AS spell_months,
    lag(agent_tier) OVER (PARTITION BY agt_code ORDER BY min(monthend_dt)) AS previous_tier
FROM islands
GROUP BY agt_code, agent_tier, island
