WITH cells AS (
    SELECT 'policies' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM policies) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'policy_clients' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM policy_clients) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'submissions' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM submissions) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'policy_snapshot' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM policy_snapshot) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM customers) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'agents' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM agents) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'agent_identities' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM agent_identities) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'agent_scorecard' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM agent_scorecard) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'margin_history' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM margin_history) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'plan_map' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM plan_map) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'locations' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM locations) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'policies' AS table_name, * FROM (DESCRIBE policies)
    UNION ALL SELECT 'policy_clients' AS table_name, * FROM (DESCRIBE policy_clients)
    UNION ALL SELECT 'submissions' AS table_name, * FROM (DESCRIBE submissions)
    UNION ALL SELECT 'policy_snapshot' AS table_name, * FROM (DESCRIBE policy_snapshot)
    UNION ALL SELECT 'customers' AS table_name, * FROM (DESCRIBE customers)
    UNION ALL SELECT 'agents' AS table_name, * FROM (DESCRIBE agents)
    UNION ALL SELECT 'agent_identities' AS table_name, * FROM (DESCRIBE agent_identities)
    UNION ALL SELECT 'agent_scorecard' AS table_name, * FROM (DESCRIBE agent_scorecard)
    UNION ALL SELECT 'margin_history' AS table_name, * FROM (DESCRIBE margin_history)
    UNION ALL SELECT 'plan_map' AS table_name, * FROM (DESCRIBE plan_map)
    UNION ALL SELECT 'locations' AS table_name, * FROM (DESCRIBE locations)
)
SELECT table_name, column_name, count(cell) AS row_count,
    count(cell) - count(cell[1]) AS null_count, count(DISTINCT cell[1]) AS distinct_count,
    if(column_type = 'VARCHAR', count(*) FILTER (trim(cell[1], ' ') = ''), NULL) AS blank_count,
    if(column_type = 'VARCHAR', count(*) FILTER (
        trim(cell[1], ' ') != '' AND (cell[1] LIKE ' %' OR cell[1] LIKE '% ')
    ), NULL) AS padded_count,
    if(column_type = 'VARCHAR', max(length(cell[1])), NULL)::INTEGER AS max_length
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
