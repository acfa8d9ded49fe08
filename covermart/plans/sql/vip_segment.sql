SELECT cli_num, cur_age - frst_iss_age AS tenure, no_pols, tot_ape,
    CASE WHEN tot_ape >= 300000 THEN '1.Platinum Elite'
        WHEN tot_ape >= 150000 THEN '2.Platinum'
        WHEN tot_ape >= 65000 THEN '3.Gold'
        WHEN tot_ape >= 20000 AND tenure >= 10 THEN '4.Silver'
        ELSE '5.Not VIP' END AS vip_cat
FROM customers
LEFT JOIN customer_holdings ON po_num = cli_num
