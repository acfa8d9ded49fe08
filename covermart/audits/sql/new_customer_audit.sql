WITH flagged AS (
    SELECT s.start_date, coalesce(d.person_first_dt < s.start_date, false) AS under_other_number,
        EXISTS (
            SELECT 1 FROM purchase_history h WHERE h.cli_num = s.cli_num AND h.issue_date < s.start_date
        ) AS has_earlier
    FROM buyer_starts s
    LEFT JOIN first_purchase f ON f.po_num = s.cli_num
    LEFT JOIN duplicate_customers d ON d.cli_num = s.cli_num
    WHERE f.frst_iss_dt IS NULL OR f.frst_iss_dt >= s.start_date
)
SELECT last_day(start_date) AS start_month, count(*) AS flagged_new,
    count(*) FILTER (has_earlier) AS with_earlier_policy,
    count(*) FILTER (under_other_number AND NOT has_earlier) AS with_other_number,
    flagged_new - with_earlier_policy - with_other_number AS confirmed_new
FROM flagged
GROUP BY start_month
