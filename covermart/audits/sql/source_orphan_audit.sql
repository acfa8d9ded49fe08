WITH links(child, parent) AS (VALUES
    ('policy_clients.pol_num', 'policies.pol_num'),
    ('submissions.pol_num', 'policies.pol_num'),
    ('policy_snapshot.pol_num', 'policies.pol_num'),
    ('policy_clients.cli_num', 'customers.cli_num'),
    ('policy_snapshot.po_num', 'customers.cli_num'),
    ('policies.agt_code', 'agents.agt_code'),
    ('policies.wa_cd_1', 'agents.agt_code'),
    ('policies.plan_code_base', 'plan_map.plan_code'),
    ('agents.loc_code', 'locations.loc_cd')
), cells(name, value) AS (
    SELECT 'policies.pol_num', pol_num FROM policies
    UNION ALL SELECT 'policies.agt_code', agt_code FROM policies
    UNION ALL SELECT 'policies.wa_cd_1', wa_cd_1 FROM policies
    UNION ALL SELECT 'policies.plan_code_base', plan_code_base FROM policies
    UNION ALL SELECT 'policy_clients.pol_num', pol_num FROM policy_clients
    UNION ALL SELECT 'policy_clients.cli_num', cli_num FROM policy_clients
    UNION ALL SELECT 'submissions.pol_num', pol_num FROM submissions
    UNION ALL SELECT 'policy_snapshot.pol_num', pol_num FROM policy_snapshot
    UNION ALL SELECT 'policy_snapshot.po_num', po_num FROM policy_snapshot
    UNION ALL SELECT 'customers.cli_num', cli_num FROM customers
    UNION ALL SELECT 'agents.agt_code', agt_code FROM agents
    UNION ALL SELECT 'agents.loc_code', loc_code FROM agents
    UNION ALL SELECT 'plan_map.plan_code', plan_code FROM plan_map
    UNION ALL SELECT 'locations.loc_cd', loc_cd FROM locations
)
SELECT child, parent, count(c.name) AS child_rows, count(c.name) - count(c.value) AS null_rows,
    count(c.value) FILTER (p.name IS NULL) AS orphan_rows,
    count(DISTINCT c.value) FILTER (p.name IS NULL) AS orphan_keys
FROM links
LEFT JOIN cells c ON c.name = child
LEFT JOIN (SELECT DISTINCT * FROM cells) p ON p.name = parent AND p.value = c.value
GROUP BY ALL
