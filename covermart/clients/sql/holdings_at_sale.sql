WITH sale_days AS (
    SELECT d.cli_num, d.issue_date, count(DISTINCT s.pol_num) AS prior_policies,
        coalesce(sum(s.tot_ape), 0)::DECIMAL(28, 2) AS prior_ape, max(s.frst_iss_dt) AS last_prior_dt
    FROM (SELECT DISTINCT cli_num, issue_date FROM purchase_history WHERE is_digital) d
    LEFT JOIN (SELECT * FROM policy_snapshot WHERE pol_stat_cd IN ('1', '2', '3', '5')) s
        ON s.po_num = d.cli_num AND s.frst_iss_dt < d.issue_date
    GROUP BY ALL
)
SELECT cli_num, pol_num, issue_date, prior_policies, prior_ape, last_prior_dt
FROM purchase_history
JOIN sale_days USING (cli_num, issue_date)
WHERE is_digital
