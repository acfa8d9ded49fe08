SELECT pol_num, pol_iss_dt, last_day(pol_iss_dt) AS reporting_date FROM policies
