SELECT cli_num, min(cli_num) OVER same AS master_cli_num, count(*) OVER same AS client_numbers,
    frst_iss_dt AS own_first_dt, min(frst_iss_dt) OVER same AS person_first_dt
FROM (
    SELECT cli_num,
        translate(trim(id_num, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS person
    FROM customers
)
LEFT JOIN first_purchase ON po_num = cli_num
WHERE person NOT IN ('', 'ZZ000000000000')
WINDOW same AS (PARTITION BY person)
QUALIFY client_numbers > 1
