WITH quarterly AS (
    SELECT route, date_trunc('quarter', issue_date) AS opens,
        sum(premium)::DECIMAL(28, 2) AS premium, sum(nbv)::DECIMAL(28, 2) AS nbv
    FROM policy_facts
    JOIN (SELECT pol_num, route, max(nbv) AS nbv FROM nbv_mart_upsell GROUP BY ALL) USING (pol_num)
    WHERE is_valid AND issue_date IS NOT NULL AND nbv IS NOT NULL
    GROUP BY ALL
)
SELECT q.route, year(q.opens) || ' Q' || quarter(q.opens) AS issue_qtr, q.premium, q.nbv,
    (q.nbv - b.nbv)::DECIMAL(28, 2) AS nbv_change,
    (q.premium - b.premium) * (b.nbv / nullif(b.premium, 0)) AS volume_effect,
    nbv_change - volume_effect AS margin_effect
FROM quarterly q
LEFT JOIN quarterly b ON b.route = q.route AND b.opens = q.opens - INTERVAL 3 MONTH
