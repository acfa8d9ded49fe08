WITH cubed AS (
    SELECT struct_pack(
            rollup_level := grouping(reporting_date, source, plan_code)::INTEGER,
            reporting_date := reporting_date, source := source, plan_code := plan_code
        ) AS cell,
        pol_num, cli_num, cc_upsell, new_ind, batch_trxn_amt, nbv, ape_upsell, nbv_upsell
    FROM customer_mart
    GROUP BY CUBE (reporting_date, source, plan_code),
        pol_num, cli_num, cc_upsell, new_ind, batch_trxn_amt, nbv, ape_upsell, nbv_upsell
), counts AS (
    SELECT cell, count(DISTINCT pol_num) AS policies, count(DISTINCT cli_num) AS buyers,
        count(DISTINCT cli_num) FILTER (new_ind = 'Y') AS new_buyers,
        count(DISTINCT cc_upsell) AS upsells
    FROM cubed GROUP BY cell
), sales AS (
    SELECT cell, sum(a) AS a, sum(b) AS b
    FROM (SELECT cell, max(batch_trxn_amt) AS a, max(nbv) AS b FROM cubed GROUP BY cell, pol_num)
    GROUP BY cell
), follow_ons AS (
    SELECT cell, sum(a) AS a, sum(b) AS b
    FROM (SELECT cell, max(ape_upsell) AS a, max(nbv_upsell) AS b FROM cubed GROUP BY cell, cc_upsell)
    GROUP BY cell
)
SELECT unnest(cell), policies, buyers, new_buyers, upsells,
    coalesce(s.a, 0)::DECIMAL(28, 2) AS premium, coalesce(s.b, 0)::DECIMAL(28, 2) AS nbv,
    u.a::DECIMAL(28, 2) AS ape_upsell, u.b::DECIMAL(28, 2) AS nbv_upsell
FROM counts
JOIN sales s USING (cell)
JOIN follow_ons u USING (cell)
