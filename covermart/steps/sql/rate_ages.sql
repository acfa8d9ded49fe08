-- A started month counts in thirty-firsts, except from one month end to another.
SELECT pol_num, effective_date, round(date_diff('month', effective_date, issue_date) + if(
    issue_date = last_day(issue_date) AND effective_date = last_day(effective_date),
    0, (day(issue_date) - day(effective_date)) / 31
), 8) AS rate_age
FROM effective_rates
JOIN policy_facts USING (pol_num)
