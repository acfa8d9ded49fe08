SELECT pol_num, pmt_mode, mode_prem, annual_premium FROM policy_facts
