WITH policy_months AS (
    SELECT pol_num, plan_code_base AS plan_code, premium,
        last_day(unnest(generate_series(date_trunc('month', issue_date), DATE '2023-12-31', INTERVAL 1 MONTH))) AS month_end
    FROM policy_facts
    WHERE is_valid AND issue_date <= DATE '2023-12-31'
), states AS (
    SELECT p.*, coalesce(held, false) AS is_in,
        lag(coalesce(held, false), 1, false) OVER in_order AS was_in,
        count(*) FILTER (held) OVER in_order AS months_in
    FROM policy_months p
    LEFT JOIN status_spells s ON s.pol_num = p.pol_num AND month_end BETWEEN change_dt AND last_dt
    WINDOW in_order AS (PARTITION BY p.pol_num ORDER BY month_end)
)
SELECT plan_code, month_end, count(*) FILTER (was_in) AS opening,
    count(*) FILTER (is_in AND months_in = 1) AS started,
    count(*) FILTER (is_in AND NOT was_in AND months_in > 1) AS reinstated,
    count(*) FILTER (was_in AND NOT is_in) AS ended, count(*) FILTER (is_in) AS closing,
    coalesce(sum(premium) FILTER (was_in AND NOT is_in), 0)::DECIMAL(28, 2) AS ended_premium,
    coalesce(sum(premium) FILTER (is_in), 0)::DECIMAL(28, 2) AS closing_premium
FROM states
GROUP BY ALL
