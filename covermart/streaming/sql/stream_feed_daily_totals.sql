SELECT batch_trxn_dt, source, count(*) AS feed_rows, sum(coalesce(case_count, 1))::BIGINT AS cases,
    coalesce(sum(batch_trxn_amt), 0)::DECIMAL(28, 2) AS amount, max(api_import_time) AS last_import
FROM (SELECT DISTINCT * FROM submissions WHERE batch_trxn_dt IS NOT NULL)
GROUP BY ALL
