SELECT pol_num, pmt_mode, mode_months FROM policies JOIN policy_premiums USING (pol_num)
