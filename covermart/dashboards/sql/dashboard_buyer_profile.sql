WITH traits AS (
    SELECT cli_num, new_ind, cc_upsell, gender, city, vip_cat, agent_ind,
        (floor(age_curr / 10)::BIGINT * 10)::VARCHAR AS age_band
    FROM customer_mart
)
SELECT dimension, segment, count(DISTINCT cli_num) AS buyers,
    count(DISTINCT cli_num) FILTER (new_ind = 'Y') AS new_buyers,
    count(DISTINCT cli_num) FILTER (cc_upsell IS NOT NULL) AS upsold_buyers,
    upsold_buyers / buyers AS upsell_rate,
    buyers / (SELECT count(DISTINCT cli_num) FROM traits) AS buyer_share
FROM traits
UNPIVOT INCLUDE NULLS (segment FOR dimension IN (gender, age_band, city, vip_cat, agent_ind))
GROUP BY dimension, segment
