SELECT cohort_month, dimension, segment, count(*) AS policies,
    count(first_year) AS due_13, count(*) FILTER (first_year) AS held_13, avg(first_year::INTEGER) AS persistency_13,
    count(second_year) AS due_25, count(*) FILTER (second_year) AS held_25, avg(second_year::INTEGER) AS persistency_25
FROM (
    SELECT last_day(p.issue_date) AS cohort_month, a.held AS first_year, b.held AS second_year,
        unnest(['plan', 'channel', 'partner']) AS dimension,
        unnest([plan_code_base, dist_chnl_cd,
            translate(trim(source, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')]) AS segment
    FROM policy_facts p
    LEFT JOIN partner_sales s ON s.pol_num = p.pol_num
    LEFT JOIN status_spells a ON a.pol_num = p.pol_num
        AND p.issue_date + INTERVAL 13 MONTH BETWEEN a.change_dt AND least(a.last_dt, DATE '2023-12-31')
    LEFT JOIN status_spells b ON b.pol_num = p.pol_num
        AND p.issue_date + INTERVAL 25 MONTH BETWEEN b.change_dt AND least(b.last_dt, DATE '2023-12-31')
    WHERE is_valid AND p.issue_date <= DATE '2023-12-31'
)
GROUP BY ALL
