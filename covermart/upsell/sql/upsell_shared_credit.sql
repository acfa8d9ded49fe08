WITH shares AS (
    SELECT *, upsell_premium / count(*) OVER (PARTITION BY cli_num, upsell_pol_num) AS part
    FROM stream_upsell_matches
)
SELECT p.cli_num, p.pol_num, count(upsell_pol_num) AS upsells,
    coalesce(sum(upsell_premium), 0)::DECIMAL(28, 2) AS full_credit,
    coalesce(sum(part), 0) AS shared_credit
FROM purchase_history p
LEFT JOIN shares s ON s.cli_num = p.cli_num AND s.anchor_pol_num = p.pol_num
WHERE p.is_digital
GROUP BY ALL
