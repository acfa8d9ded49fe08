SELECT cli_num, cur_age, frst_iss_age, cur_age - frst_iss_age AS tenure FROM customers
