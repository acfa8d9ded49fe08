SELECT pol_num, source, issue_date
FROM (
    SELECT DISTINCT ON (pol_num) pol_num, source
    FROM submissions
    WHERE api_import_time IS NOT NULL
    ORDER BY api_import_time, source NULLS LAST
)
JOIN policy_facts USING (pol_num)
WHERE is_valid AND issue_date IS NOT NULL
