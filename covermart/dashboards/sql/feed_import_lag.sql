SELECT source, last_day(batch_trxn_dt) AS paid_month, count(*) AS feed_rows,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.95) AS p95_days,
    max(days)::INTEGER AS max_days,
    count(*) FILTER (api_import_time::DATE > last_day(batch_trxn_dt)) AS after_month_end
FROM (SELECT *, api_import_time::DATE - batch_trxn_dt AS days FROM submissions)
WHERE days IS NOT NULL
GROUP BY ALL
