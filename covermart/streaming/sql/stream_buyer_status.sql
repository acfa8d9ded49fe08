SELECT cli_num,
    min(issue_date) FILTER (is_digital) AS first_digital_date,
    max(issue_date) FILTER (is_digital) AS last_digital_date,
    if(min(issue_date) < first_digital_date, 'N', 'Y') AS new_ind,
    count(*) FILTER (is_digital) AS digital_purchases,
    count(*) FILTER (NOT is_digital) AS other_purchases,
    sum(premium)::DECIMAL(28, 2) AS premium
FROM purchase_history
GROUP BY cli_num
HAVING bool_or(is_digital)
