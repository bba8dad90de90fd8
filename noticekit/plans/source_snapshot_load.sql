-- Rows read, rows after dropping identical repeats, repeated ids and null ids per table.
SELECT 'org_unit' AS table_name, (SELECT count(*) FROM org_unit) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM org_unit)) AS rows_written,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM org_unit) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS duplicate_ids,
       (SELECT count(*) FROM org_unit WHERE id IS NULL) AS null_keys
UNION ALL SELECT 'usr', (SELECT count(*) FROM usr), (SELECT count(*) FROM (SELECT DISTINCT * FROM usr)), (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM usr) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM usr WHERE id IS NULL)
UNION ALL SELECT 'card', (SELECT count(*) FROM card), (SELECT count(*) FROM (SELECT DISTINCT * FROM card)), (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM card) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM card WHERE id IS NULL)
UNION ALL SELECT 'usr_setting', (SELECT count(*) FROM usr_setting), (SELECT count(*) FROM (SELECT DISTINCT * FROM usr_setting)), (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM usr_setting) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM usr_setting WHERE id IS NULL)
UNION ALL SELECT 'standing_penalty', (SELECT count(*) FROM standing_penalty), (SELECT count(*) FROM (SELECT DISTINCT * FROM standing_penalty)), (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM standing_penalty) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM standing_penalty WHERE id IS NULL)
UNION ALL SELECT 'circulation', (SELECT count(*) FROM circulation), (SELECT count(*) FROM (SELECT DISTINCT * FROM circulation)), (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM circulation) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM circulation WHERE id IS NULL)
UNION ALL SELECT 'hold_request', (SELECT count(*) FROM hold_request), (SELECT count(*) FROM (SELECT DISTINCT * FROM hold_request)), (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM hold_request) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM hold_request WHERE id IS NULL)
UNION ALL SELECT 'hold_copy_map', (SELECT count(*) FROM hold_copy_map), (SELECT count(*) FROM (SELECT DISTINCT * FROM hold_copy_map)), (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM hold_copy_map) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM hold_copy_map WHERE id IS NULL)
UNION ALL SELECT 'asset_copy', (SELECT count(*) FROM asset_copy), (SELECT count(*) FROM (SELECT DISTINCT * FROM asset_copy)), (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM asset_copy) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM asset_copy WHERE id IS NULL)
UNION ALL SELECT 'call_number', (SELECT count(*) FROM call_number), (SELECT count(*) FROM (SELECT DISTINCT * FROM call_number)), (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM call_number) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM call_number WHERE id IS NULL)
UNION ALL SELECT 'bib_record', (SELECT count(*) FROM bib_record), (SELECT count(*) FROM (SELECT DISTINCT * FROM bib_record)), (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM bib_record) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM bib_record WHERE id IS NULL)
UNION ALL SELECT 'extract_run', (SELECT count(*) FROM extract_run), (SELECT count(*) FROM (SELECT DISTINCT * FROM extract_run)), (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM extract_run) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT count(*) FROM extract_run WHERE id IS NULL)
