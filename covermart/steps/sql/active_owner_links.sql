SELECT pol_num, cli_num FROM policy_clients WHERE link_typ = 'O' AND rec_status = 'A'
