WITH buyers AS (
    SELECT h.prior_ape, v.tot_ape, v.vip_cat,
        v.tenure - (DATE '2023-12-31' - s.start_date) // 365 AS tenure_then
    FROM buyer_starts s
    JOIN holdings_at_sale h ON h.cli_num = s.cli_num AND h.pol_num = s.start_pol_num
    JOIN vip_segment v ON v.cli_num = s.cli_num
    WHERE s.start_date <= DATE '2023-12-31'
)
SELECT
    CASE WHEN prior_ape >= 300000 THEN '1.Platinum Elite'
        WHEN prior_ape >= 150000 THEN '2.Platinum'
        WHEN prior_ape >= 65000 THEN '3.Gold'
        WHEN prior_ape >= 20000 AND tenure_then >= 10 THEN '4.Silver'
        ELSE '5.Not VIP' END AS tier_then,
    vip_cat AS tier_now, count(*) AS buyers, sum(prior_ape)::DECIMAL(28, 2) AS ape_then,
    coalesce(sum(tot_ape), 0)::DECIMAL(28, 2) AS ape_now
FROM buyers
GROUP BY ALL
