WITH written AS (
    SELECT p.wa_cd_1, h.pol_num, h.premium, count(*) FILTER (i.agt_code = p.wa_cd_1) > 0 AS own,
        count(i.agt_code) > 0 AS to_agent
    FROM purchase_history h
    JOIN policies p USING (pol_num)
    LEFT JOIN customers c USING (cli_num)
    LEFT JOIN agent_identities i ON i.id_num = c.id_num AND i.id_num NOT IN ('', 'ZZ000000000000')
    WHERE p.wa_cd_1 IS NOT NULL
    GROUP BY ALL
)
SELECT wa_cd_1 AS agt_code, count(*) AS policies, count(*) FILTER (own) AS own_policies,
    count(*) FILTER (to_agent AND NOT own) AS colleague_policies,
    sum(premium)::DECIMAL(28, 2) AS premium,
    coalesce(sum(premium) FILTER (own), 0)::DECIMAL(28, 2) AS own_premium
FROM written
GROUP BY wa_cd_1
HAVING bool_or(to_agent)
