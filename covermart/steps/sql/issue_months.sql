SELECT pol_num, pol_iss_dt, month(pol_iss_dt)::INTEGER AS issue_month FROM policies
