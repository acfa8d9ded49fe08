SELECT s.*, u.pol_num AS cc_upsell, u.pol_iss_dt AS iss_dt_upsell,
    coalesce(u.ape_upsell, 0) AS ape_upsell, coalesce(u.nbv_upsell, 0) AS nbv_upsell
FROM owned_digital_policies s
LEFT JOIN report_upsell_candidates u
    ON u.cli_num = s.cli_num AND u.pol_iss_dt BETWEEN s.pol_iss_dt + 1 AND s.pol_iss_dt + 180
