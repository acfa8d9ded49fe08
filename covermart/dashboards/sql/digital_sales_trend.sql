WITH sales AS (
    SELECT pol_num, plan_code, issue_date, premium,
        bool_or(frst_iss_dt IS NULL OR frst_iss_dt >= issue_date) AS is_new
    FROM purchase_history
    LEFT JOIN first_purchase ON po_num = cli_num
    WHERE is_digital
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT plan_code, last_day(unnest(generate_series(
        min(min(issue_date)) OVER (), max(max(issue_date)) OVER (), INTERVAL 1 DAY
    ))) AS sales_month
    FROM sales GROUP BY plan_code
), monthly AS (
    SELECT g.plan_code, g.sales_month, count(pol_num) AS policies,
        count(*) FILTER (is_new) AS new_customer_policies,
        coalesce(sum(premium), 0)::DECIMAL(28, 2) AS premium
    FROM grid g
    LEFT JOIN sales s ON s.plan_code = g.plan_code AND last_day(s.issue_date) = g.sales_month
    GROUP BY ALL
)
SELECT m.*,
    (sum(m.premium) OVER (PARTITION BY m.plan_code, year(m.sales_month) ORDER BY m.sales_month))::DECIMAL(28, 2) AS premium_ytd,
    y.premium AS premium_prior_year
FROM monthly m
LEFT JOIN monthly y ON y.plan_code = m.plan_code AND date_diff('month', y.sales_month, m.sales_month) = 12
