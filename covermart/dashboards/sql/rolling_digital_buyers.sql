WITH sales AS (
    SELECT DISTINCT cli_num, issue_date, min(issue_date) OVER (PARTITION BY cli_num) AS first_date
    FROM purchase_history
    WHERE is_digital
), calendar AS (
    SELECT unnest(generate_series(min(issue_date), max(issue_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM sales
)
SELECT calendar_date,
    count(DISTINCT cli_num) FILTER (first_date = calendar_date) AS first_time_buyers,
    count(DISTINCT cli_num) FILTER (issue_date = calendar_date) AS buyers_1d,
    count(DISTINCT cli_num) FILTER (issue_date > calendar_date - 30) AS buyers_30d,
    count(DISTINCT cli_num) AS buyers_180d
FROM calendar
LEFT JOIN sales ON issue_date BETWEEN calendar_date - 179 AND calendar_date
GROUP BY ALL
