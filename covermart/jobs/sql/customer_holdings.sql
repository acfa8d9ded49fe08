SELECT po_num, count(DISTINCT pol_num) AS no_pols, sum(tot_ape)::DECIMAL(28, 2) AS tot_ape
FROM policy_snapshot
WHERE pol_stat_cd IN ('1', '2', '3', '5')
GROUP BY ALL
