WITH totals AS (
    SELECT reporting_date, agent_code_level_6, agt_code, count(*) AS policies,
        coalesce(sum(nbv), 0)::DECIMAL(28, 2) AS nbv
    FROM (
        SELECT reporting_date, agent_code_level_6, agt_code, pol_num, max(nbv) AS nbv
        FROM mart_anchors WHERE agt_code IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT reporting_date, agent_code_level_6, agt_code,
    (row_number() OVER (board ORDER BY nbv DESC, agt_code))::INTEGER AS agent_rank, policies, nbv,
    (sum(nbv) OVER board)::DECIMAL(28, 2) AS region_nbv
FROM totals
WINDOW board AS (PARTITION BY reporting_date, agent_code_level_6)
QUALIFY agent_rank <= 10
