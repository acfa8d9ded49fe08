SELECT pol_num, agent_location_code, effective_date, route, margin, nbv FROM report_feed_values
