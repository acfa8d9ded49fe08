SELECT plan_code_base AS plan_code, last_day(issue_date) AS issue_month, count(*) AS policies,
    count(*) FILTER (q.n = 0) AS no_quarter_rate, count(*) FILTER (q.n > 1) AS many_quarter_rates,
    count(*) FILTER (e.n = 0) AS no_effective_rate, count(*) FILTER (e.n > 1) AS many_effective_rates,
    coalesce(sum(premium) FILTER (q.n = 0 OR e.n = 0), 0)::DECIMAL(28, 2) AS uncovered_premium
FROM policy_facts
JOIN (SELECT pol_num, count(effective_qtr) AS n FROM quarter_rates GROUP BY ALL) q USING (pol_num)
JOIN (SELECT pol_num, count(effective_date) AS n FROM effective_rates GROUP BY ALL) e USING (pol_num)
WHERE issue_date IS NOT NULL
GROUP BY ALL
