SELECT * FROM agents SEMI JOIN location_routes ON prefix = left(loc_code, 3)
