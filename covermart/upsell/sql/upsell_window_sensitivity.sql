WITH near AS (
    SELECT a.plan_code, a.window_days, (a.cli_num, a.pol_num) AS anchor,
        (u.cli_num, u.pol_num) AS other, u.premium, u.issue_date - a.issue_date AS gap
    FROM (SELECT *, unnest([30, 60, 90, 180, 365]) AS window_days FROM purchase_history WHERE is_digital) a
    LEFT JOIN (SELECT * FROM purchase_history WHERE NOT is_digital) u ON u.cli_num = a.cli_num
        AND u.issue_date BETWEEN a.issue_date - a.window_days AND a.issue_date + a.window_days
), amounts AS (
    SELECT plan_code, window_days, sum(premium) AS amount
    FROM (SELECT DISTINCT plan_code, window_days, other, premium FROM near WHERE gap > 0)
    GROUP BY ALL
)
SELECT plan_code, window_days, count(DISTINCT anchor) AS anchors,
    count(DISTINCT anchor) FILTER (gap > 0) AS followed,
    count(DISTINCT anchor) FILTER (gap < 0) AS preceded,
    count(DISTINCT other) FILTER (gap > 0) AS upsells,
    coalesce(max(amount), 0)::DECIMAL(28, 2) AS upsell_premium
FROM near
LEFT JOIN amounts USING (plan_code, window_days)
GROUP BY ALL
