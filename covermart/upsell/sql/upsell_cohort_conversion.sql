SELECT last_day(start_date) AS cohort_month, if(frst_iss_dt < start_date, 'N', 'Y') AS new_ind,
    count(*) AS buyers,
    count(*) FILTER (days_to_upsell <= 30) AS converted_30d,
    count(*) FILTER (days_to_upsell <= 90) AS converted_90d,
    count(*) FILTER (days_to_upsell <= 180) AS converted_180d,
    sum(upsell_premium)::DECIMAL(28, 2) AS upsell_premium,
    cohort_month + 180 <= DATE '2023-12-31' AS is_complete
FROM buyer_starts
LEFT JOIN first_purchase ON po_num = cli_num
GROUP BY cohort_month, new_ind
