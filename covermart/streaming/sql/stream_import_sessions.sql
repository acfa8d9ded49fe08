WITH instants AS (
    SELECT source, api_import_time AS moment, count(*) AS n,
        lag(api_import_time) OVER (PARTITION BY source ORDER BY api_import_time) AS previous
    FROM submissions
    WHERE api_import_time IS NOT NULL
    GROUP BY source, api_import_time
), numbered AS (
    SELECT *, count(*) FILTER (moment > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY source ORDER BY moment) AS run
    FROM instants
)
SELECT source, min(moment) AS run_start, max(moment) AS run_end, sum(n)::BIGINT AS feed_rows,
    lag(max(moment)) OVER (PARTITION BY source ORDER BY run) AS previous_run_end
FROM numbered
GROUP BY source, run
