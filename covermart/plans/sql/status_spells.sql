-- Each status of a policy, from its first day up to the day before the next.
SELECT pol_num, change_dt, pol_stat_cd IN ('1', '2', '3', '5') AS held,
    lead(change_dt, 1, DATE '9999-12-31') OVER (PARTITION BY pol_num ORDER BY change_dt) - 1 AS last_dt
FROM (
    SELECT DISTINCT ON (pol_num, change_dt) *
    FROM policy_status_history
    WHERE pol_stat_cd IS NOT NULL AND change_dt IS NOT NULL
    ORDER BY recorded_at DESC NULLS LAST, pol_stat_cd DESC
)
