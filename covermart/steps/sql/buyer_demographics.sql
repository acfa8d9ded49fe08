SELECT s.*, sex_code, cur_age, city FROM owned_digital_policies s JOIN customers USING (cli_num)
