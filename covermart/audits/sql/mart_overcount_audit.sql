WITH amounts AS (
    SELECT reporting_date, measure, if(measure LIKE '%upsell', cc_upsell, pol_num) AS item, amount
    FROM customer_mart
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (batch_trxn_amt, nbv, ape_upsell, nbv_upsell))
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY reporting_date, measure, item ORDER BY amount DESC NULLS LAST
    ) AS place
    FROM amounts
    WHERE item IS NOT NULL
)
SELECT reporting_date, measure, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS plain_sum,
    coalesce(sum(amount) FILTER (place = 1), 0)::DECIMAL(28, 2) AS counted_once,
    plain_sum / nullif(counted_once, 0) AS inflation
FROM ranked
GROUP BY reporting_date, measure
