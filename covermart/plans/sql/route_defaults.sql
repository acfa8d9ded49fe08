-- The plans' default margins with one row per plan row and route.
SELECT plan_code, replace(name, 'nbv_margin_', '') AS route, margin
FROM (SELECT *, NULL::DECIMAL(16, 14) AS nbv_margin_mi FROM plan_map)
UNPIVOT INCLUDE NULLS (margin FOR name IN (COLUMNS('^nbv_margin_')))
