SELECT pol_num, pol_iss_dt, year(pol_iss_dt) || ' Q' || quarter(pol_iss_dt) AS issue_qtr FROM policies
