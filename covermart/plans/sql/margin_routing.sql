SELECT pol_num, loc_code,
    CASE WHEN loc_code IS NULL OR channel_route = 'agency' THEN channel_route
        ELSE coalesce(b.route, 'other_channel') END AS report_route,
    CASE WHEN loc_code IS NULL AND dist_chnl_cd IN ('51', '52', '53') THEN 'other_channel'
        WHEN loc_code IS NULL OR dist_chnl_cd = '*' THEN channel_route
        ELSE coalesce(b.route, 'other_channel') END AS mart_route
FROM policy_facts
LEFT JOIN location_routes b ON b.prefix = left(loc_code, 3)
