WITH counted(table_name, first_key, second_key, row_count, distinct_rows) AS (
    SELECT 'policy_clients', pol_num, '', count(*), count(DISTINCT t)
    FROM policy_clients t WHERE link_typ = 'O' GROUP BY ALL
    UNION ALL
    SELECT 'submissions', pol_num, '', count(*), count(DISTINCT t) FROM submissions t GROUP BY ALL
    UNION ALL
    SELECT 'margin_history', plan_code, effective_qtr, count(*), count(DISTINCT t)
    FROM margin_history t GROUP BY ALL
    UNION ALL
    SELECT 'plan_map', plan_code, '', count(*), count(DISTINCT t) FROM plan_map t GROUP BY ALL
    UNION ALL
    SELECT 'agent_scorecard', agt_code, monthend_dt::VARCHAR, count(*), count(DISTINCT t)
    FROM agent_scorecard t GROUP BY ALL
    UNION ALL
    SELECT 'locations', loc_cd, '', count(*), count(DISTINCT t) FROM locations t GROUP BY ALL
    UNION ALL
    SELECT 'agent_identities', id_num, '', count(*), count(DISTINCT t)
    FROM agent_identities t GROUP BY ALL
)
SELECT * FROM counted WHERE row_count > 1 AND first_key IS NOT NULL AND second_key IS NOT NULL
