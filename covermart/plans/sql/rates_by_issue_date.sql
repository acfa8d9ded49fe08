-- For each plan and issue date that occurs, the rates in effect, by route.
SELECT d.issue_date, r.*
FROM (SELECT DISTINCT plan_code_base, pol_iss_dt::DATE AS issue_date FROM policies) d
JOIN route_rates r ON r.plan_code = d.plan_code_base
WHERE date_diff('month', effective_date, issue_date) - (
    day(issue_date) < day(effective_date)
    AND NOT (issue_date = last_day(issue_date) AND effective_date = last_day(effective_date))
)::INTEGER IN (0, 1, 2)
