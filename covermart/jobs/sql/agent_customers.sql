SELECT cli_num, 'Y' AS agt_ind FROM customers JOIN agent_identities USING (id_num)
