SELECT DISTINCT ON (pol_num) *
FROM submissions
WHERE pol_num IS NOT NULL
ORDER BY api_import_time DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
