SELECT *, 'Y' AS agt_ind FROM agent_identities
