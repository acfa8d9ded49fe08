SELECT * FROM policies WHERE year(pol_iss_dt) >= 2022
