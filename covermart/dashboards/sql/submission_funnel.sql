WITH earliest AS (
    SELECT DISTINCT ON (pol_num) pol_num, source, api_import_time::DATE AS imported
    FROM submissions
    WHERE pol_num IS NOT NULL AND api_import_time IS NOT NULL
    ORDER BY api_import_time, source NULLS LAST
)
SELECT source, last_day(imported) AS import_month, count(*) AS cases, count(p.pol_num) AS with_policy,
    count(issue_date) FILTER (is_valid) AS issued, count(issue_date) FILTER (is_held) AS held,
    avg(issue_date - imported) FILTER (is_valid) AS mean_days_to_issue
FROM earliest s
LEFT JOIN policy_facts p ON p.pol_num = s.pol_num
GROUP BY ALL
