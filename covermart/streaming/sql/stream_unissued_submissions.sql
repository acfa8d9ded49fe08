SELECT c.pol_num, paid_dt, paid_dt + 30 AS due_dt, pol_iss_dt::DATE AS issue_date,
    CASE WHEN p.pol_num IS NULL THEN 'no_policy'
        WHEN pol_iss_dt IS NULL THEN 'not_issued'
        ELSE 'issued_late' END AS problem
FROM (SELECT pol_num, min(batch_trxn_dt) AS paid_dt FROM submissions WHERE pol_num IS NOT NULL GROUP BY ALL) c
LEFT JOIN policies p ON p.pol_num = c.pol_num
WHERE due_dt < DATE '2023-12-31' AND (issue_date <= due_dt) IS NOT TRUE
