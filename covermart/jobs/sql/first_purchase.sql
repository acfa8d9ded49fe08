SELECT po_num, min(frst_iss_dt) AS frst_iss_dt FROM policy_snapshot GROUP BY ALL
