SELECT po_num, tot_ape,
    CASE WHEN tot_ape >= 300000 THEN '1.Platinum Elite'
        WHEN tot_ape >= 150000 THEN '2.Platinum'
        WHEN tot_ape >= 65000 THEN '3.Gold'
        ELSE '5.Not VIP' END AS vip_cat
FROM customer_holdings
