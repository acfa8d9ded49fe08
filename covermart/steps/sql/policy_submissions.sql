SELECT pol_num, source, api_import_time, batch_trxn_amt AS feed_amt, agent_location_code AS feed_location
FROM policies
LEFT JOIN submissions USING (pol_num)
