WITH entries AS (
    SELECT source, issue_date AS day, 'sale' AS kind, NULL AS cli_num,
        (SELECT max(nbv) FROM nbv_report_anchor v WHERE v.pol_num = s.pol_num) AS amount
    FROM partner_sales s
    UNION ALL
    SELECT source, s.issue_date, 'buyer', cli_num, NULL
    FROM partner_sales s JOIN purchase_history USING (pol_num)
    UNION ALL
    SELECT source, api_import_time::DATE, 'refund', NULL, -batch_trxn_amt
    FROM (SELECT DISTINCT * FROM submissions WHERE batch_trxn_amt < 0)
    UNION ALL
    SELECT source, cost_dt, CASE cost_type WHEN 'commission' THEN 'commission' ELSE 'other' END, NULL, amount
    FROM (SELECT DISTINCT * FROM partner_costs)
), totals AS (
    SELECT translate(trim(source, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS partner,
        sales_period, count(*) FILTER (kind = 'sale') AS policies, count(DISTINCT cli_num) AS buyers,
        coalesce(sum(amount) FILTER (kind = 'sale'), 0)::DECIMAL(28, 2) AS nbv,
        coalesce(sum(amount) FILTER (kind = 'refund'), 0)::DECIMAL(28, 2) AS refunds,
        coalesce(sum(amount) FILTER (kind = 'commission'), 0)::DECIMAL(28, 2) AS commission,
        coalesce(sum(amount) FILTER (kind = 'other'), 0)::DECIMAL(28, 2) AS other_costs
    FROM (SELECT *, unnest(['all', strftime(day, '%Y-%m')]) AS sales_period FROM entries)
    WHERE sales_period IS NOT NULL
    GROUP BY ALL
)
SELECT *, (nbv - refunds - commission - other_costs)::DECIMAL(28, 2) AS net_value,
    net_value::DOUBLE / nullif(buyers, 0) AS net_per_buyer
FROM totals
