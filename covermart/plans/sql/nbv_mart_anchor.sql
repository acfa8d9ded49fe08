SELECT pol_num, batch_trxn_amt AS feed_amt, route, margin, nbv FROM mart_feed_values
