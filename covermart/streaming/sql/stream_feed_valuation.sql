SELECT pol_num, source, api_import_time, batch_trxn_amt AS feed_amt, plan_code_base AS plan_code, route, nbv
FROM mart_feed_values
WHERE is_fed
UNION ALL
SELECT pol_num, source, api_import_time, batch_trxn_amt, NULL, NULL, NULL
FROM submissions
ANTI JOIN policies USING (pol_num)
