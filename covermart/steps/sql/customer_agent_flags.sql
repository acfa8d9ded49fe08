SELECT cli_num, coalesce(agt_ind, 'N') AS agent_ind FROM customers LEFT JOIN agent_customers USING (cli_num)
