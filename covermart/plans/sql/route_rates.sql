-- The margin history with one row per rate and route.
SELECT plan_code, effective_qtr, effective_date, replace(name, 'nbv_margin_', '') AS route, margin
FROM (SELECT *, NULL::DECIMAL(16, 14) AS nbv_margin_mi FROM margin_history)
UNPIVOT INCLUDE NULLS (margin FOR name IN (COLUMNS('^nbv_margin_')))
