WITH ends AS (
    SELECT plan_code, least(days_to_upsell, DATE '2023-12-31' - start_date)::INTEGER AS duration_days,
        count(*) AS clients,
        count(*) FILTER (days_to_upsell <= DATE '2023-12-31' - start_date) AS converted
    FROM buyer_starts
    WHERE start_date <= DATE '2023-12-31'
    GROUP BY ALL
), life_table AS (
    SELECT e.plan_code, e.duration_days, sum(later.clients)::BIGINT AS at_risk, e.converted,
        e.clients - e.converted AS censored
    FROM ends e
    JOIN ends later ON later.plan_code = e.plan_code AND later.duration_days >= e.duration_days
    GROUP BY ALL
)
SELECT *, product(1 - converted / at_risk) OVER (PARTITION BY plan_code ORDER BY duration_days) AS survival
FROM life_table
