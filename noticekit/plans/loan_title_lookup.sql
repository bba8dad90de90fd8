-- Every loan with its item barcode, call number label, record and title.
SELECT l.id AS circ_id, ac.barcode AS item_barcode, cn.label AS call_number_label, cn.record, b.title
FROM (SELECT DISTINCT id, target_copy FROM circulation) l
LEFT JOIN asset_copy ac ON ac.id = l.target_copy
LEFT JOIN call_number cn ON cn.id = ac.call_number
LEFT JOIN bib_record b ON b.id = cn.record
