SELECT p.*, a.loc_code FROM policies p LEFT JOIN agents a ON a.agt_code = p.wa_cd_1
