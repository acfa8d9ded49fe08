SELECT pol_num, case_count AS reported, coalesce(case_count, 1) AS cases FROM submissions
