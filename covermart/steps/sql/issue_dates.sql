SELECT pol_num, pol_iss_dt, pol_iss_dt::DATE AS issue_date FROM policies
