SELECT pol_num, pol_iss_dt, year(pol_iss_dt)::INTEGER AS issue_year FROM policies
