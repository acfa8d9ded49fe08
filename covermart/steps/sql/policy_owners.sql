SELECT pol_num, cli_num, plan_code_base FROM policies JOIN policy_clients USING (pol_num) WHERE link_typ = 'O'
