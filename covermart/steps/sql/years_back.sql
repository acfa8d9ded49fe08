SELECT pol_num, pol_iss_dt, (year(current_date) - year(pol_iss_dt))::INTEGER AS years_back FROM policies
