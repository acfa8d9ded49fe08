WITH latest AS (
    SELECT DISTINCT ON (pol_num) pol_num, batch_trxn_amt, count(*) OVER (PARTITION BY pol_num) AS n
    FROM submissions
    WHERE pol_num IS NOT NULL
    ORDER BY api_import_time DESC NULLS LAST, batch_trxn_amt DESC NULLS LAST
)
SELECT coalesce(s.pol_num, p.pol_num) AS pol_num, coalesce(n, 0) AS feed_rows,
    batch_trxn_amt AS feed_amt, premium, (batch_trxn_amt - premium)::DECIMAL(28, 2) AS difference,
    CASE WHEN s.pol_num IS NULL THEN 'no_feed'
        WHEN p.pol_num IS NULL THEN 'no_policy'
        WHEN difference IS NULL THEN 'not_comparable'
        WHEN difference = 0 THEN 'equal'
        ELSE 'differs' END AS outcome
FROM latest s
FULL JOIN policy_facts p ON p.pol_num = s.pol_num
WHERE s.pol_num IS NOT NULL OR p.is_digital
