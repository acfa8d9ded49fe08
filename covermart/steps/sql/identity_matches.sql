SELECT cli_num, count(*) AS agent_records FROM agent_customers GROUP BY ALL
