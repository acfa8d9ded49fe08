SELECT pol_num, source, api_import_time, batch_trxn_amt,
    CASE WHEN pol_num IS NULL THEN 'no_policy_number'
        WHEN pol_num NOT IN (SELECT pol_num FROM policies) THEN 'unknown_policy'
        WHEN api_import_time IS NULL THEN 'no_import_time'
        WHEN batch_trxn_amt IS NULL THEN 'no_amount'
        WHEN row_number() OVER (PARTITION BY feed_row) > 1 THEN 'repeated'
        ELSE 'accepted' END AS verdict
FROM submissions feed_row
