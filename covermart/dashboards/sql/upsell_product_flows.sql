SELECT plan_code, cc_productgroup, count(*) AS pairs, count(DISTINCT cli_num) AS clients,
    median(iss_dt_upsell - pol_iss_dt) AS median_days,
    count(*) / sum(count(*)) OVER (PARTITION BY plan_code) AS share_of_plan
FROM (
    SELECT DISTINCT plan_code, cc_productgroup, cli_num, pol_num, cc_upsell, pol_iss_dt, iss_dt_upsell
    FROM customer_mart
    WHERE cc_upsell IS NOT NULL
)
GROUP BY plan_code, cc_productgroup
