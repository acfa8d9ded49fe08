SELECT pol_num, effective_date, floor(rate_age)::BIGINT AS rate_age FROM rate_ages
