-- The location prefixes of the partner banks, and their margin routes.
SELECT * FROM (VALUES ('TCB', 'banca_tcb'), ('SAG', 'banca_scb')) AS listed(prefix, route)
