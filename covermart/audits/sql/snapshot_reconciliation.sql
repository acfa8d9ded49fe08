WITH findings(pol_num, finding) AS (
    SELECT pol_num, 'not_in_snapshot' FROM policies ANTI JOIN policy_snapshot USING (pol_num)
    UNION
    SELECT pol_num, 'not_in_policies' FROM policy_snapshot ANTI JOIN policies USING (pol_num)
    UNION
    SELECT pol_num, 'repeated' FROM policy_snapshot GROUP BY pol_num HAVING count(*) > 1
    UNION
    SELECT pol_num, 'status_differs' FROM policy_snapshot s JOIN policies p USING (pol_num)
    WHERE s.pol_stat_cd IS DISTINCT FROM p.pol_stat_cd
    UNION
    SELECT pol_num, 'date_differs' FROM policy_snapshot s JOIN policies p USING (pol_num)
    WHERE s.frst_iss_dt IS DISTINCT FROM p.pol_iss_dt::DATE
    UNION
    SELECT s.pol_num, 'owner_differs' FROM policy_snapshot s JOIN policies p USING (pol_num)
    ANTI JOIN active_owner_links o ON o.pol_num = s.pol_num AND o.cli_num = s.po_num
)
SELECT f.pol_num, f.finding, count(s.pol_num) AS snapshot_rows
FROM findings f
LEFT JOIN policy_snapshot s ON s.pol_num = f.pol_num
GROUP BY ALL
