SELECT po_num, tot_ape, row_number() OVER in_order AS value_rank,
    (1 + 10 * (row_number() OVER in_order - 1) // count(*) OVER ())::INTEGER AS decile,
    sum(tot_ape) OVER in_order / sum(tot_ape) OVER () AS cumulative_share
FROM customer_holdings
WHERE po_num IS NOT NULL AND tot_ape > 0
WINDOW in_order AS (ORDER BY tot_ape DESC, po_num)
