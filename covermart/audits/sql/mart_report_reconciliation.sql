SELECT pol_num, cli_num, coalesce(m.n, 0) AS mart_rows, coalesce(r.n, 0) AS report_rows,
    m.nbv AS mart_nbv, r.nbv AS report_nbv,
    CASE WHEN m.n IS NULL THEN if(year(issue_date) < 2022, 'issue_year', 'no_customer')
        WHEN r.n IS NULL THEN if(is_digital, if(is_valid, 'owner_inactive', 'status_excluded'), 'plan_not_listed')
        ELSE if(m.nbv IS DISTINCT FROM r.nbv, 'nbv_differs', 'same_nbv') END AS outcome
FROM (SELECT pol_num, cli_num, count(*) AS n, max(nbv) AS nbv FROM customer_mart GROUP BY ALL) m
FULL JOIN (SELECT pol_num, cli_num, count(*) AS n, max(nbv) AS nbv FROM submission_report GROUP BY ALL) r
    USING (pol_num, cli_num)
JOIN policy_facts USING (pol_num)
