SELECT * FROM policies WHERE left(plan_code_base, 3) IN ('FDB', 'BIC', 'PN0')
