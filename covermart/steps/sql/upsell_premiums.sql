SELECT pol_num, pmt_mode, mode_prem, ape_upsell FROM policy_facts
