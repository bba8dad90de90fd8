-- Rows naming no row of the referenced table, per checked reference column.
WITH u AS (SELECT DISTINCT * FROM usr_setting), c AS (SELECT DISTINCT * FROM circulation),
     m AS (SELECT DISTINCT * FROM hold_copy_map)
SELECT 'usr' AS table_name, 'card' AS column_name, count(*) FILTER (WHERE card IS NOT NULL AND card NOT IN (SELECT id FROM card)) AS dangling_rows FROM usr
UNION ALL SELECT 'usr', 'home_ou', count(*) FILTER (WHERE home_ou IS NOT NULL AND home_ou NOT IN (SELECT id FROM org_unit)) FROM usr
UNION ALL SELECT 'circulation', 'circ_lib', count(*) FILTER (WHERE circ_lib IS NOT NULL AND circ_lib NOT IN (SELECT id FROM org_unit)) FROM c
UNION ALL SELECT 'hold_request', 'pickup_lib', count(*) FILTER (WHERE pickup_lib IS NOT NULL AND pickup_lib NOT IN (SELECT id FROM org_unit)) FROM hold_request
UNION ALL SELECT 'asset_copy', 'circ_lib', count(*) FILTER (WHERE circ_lib IS NOT NULL AND circ_lib NOT IN (SELECT id FROM org_unit)) FROM asset_copy
UNION ALL SELECT 'card', 'usr', count(*) FILTER (WHERE usr IS NOT NULL AND usr NOT IN (SELECT id FROM usr)) FROM card
UNION ALL SELECT 'usr_setting', 'usr', count(*) FILTER (WHERE usr IS NOT NULL AND usr NOT IN (SELECT id FROM usr)) FROM u
UNION ALL SELECT 'standing_penalty', 'usr', count(*) FILTER (WHERE usr IS NOT NULL AND usr NOT IN (SELECT id FROM usr)) FROM standing_penalty
UNION ALL SELECT 'circulation', 'usr', count(*) FILTER (WHERE usr IS NOT NULL AND usr NOT IN (SELECT id FROM usr)) FROM c
UNION ALL SELECT 'hold_request', 'usr', count(*) FILTER (WHERE usr IS NOT NULL AND usr NOT IN (SELECT id FROM usr)) FROM hold_request
UNION ALL SELECT 'circulation', 'target_copy', count(*) FILTER (WHERE target_copy IS NOT NULL AND target_copy NOT IN (SELECT id FROM asset_copy)) FROM c
UNION ALL SELECT 'hold_request', 'current_copy', count(*) FILTER (WHERE current_copy IS NOT NULL AND current_copy NOT IN (SELECT id FROM asset_copy)) FROM hold_request
UNION ALL SELECT 'hold_copy_map', 'target_copy', count(*) FILTER (WHERE target_copy IS NOT NULL AND target_copy NOT IN (SELECT id FROM asset_copy)) FROM m
UNION ALL SELECT 'circulation', 'parent_circ', count(*) FILTER (WHERE parent_circ IS NOT NULL AND parent_circ NOT IN (SELECT id FROM circulation)) FROM c
UNION ALL SELECT 'hold_copy_map', 'hold', count(*) FILTER (WHERE hold IS NOT NULL AND hold NOT IN (SELECT id FROM hold_request)) FROM m
UNION ALL SELECT 'asset_copy', 'call_number', count(*) FILTER (WHERE call_number IS NOT NULL AND call_number NOT IN (SELECT id FROM call_number)) FROM asset_copy
