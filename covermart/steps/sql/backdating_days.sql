SELECT pol_num, pol_iss_dt, pol_eff_dt, (pol_iss_dt::DATE - pol_eff_dt)::INTEGER AS backdated_days
FROM policies
