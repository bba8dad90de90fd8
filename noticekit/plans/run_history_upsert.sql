-- Last committed run per feed and scope key.
SELECT feed AS extract_type, coalesce((SELECT string_agg(x, ',' ORDER BY x COLLATE "C")
                 FROM (SELECT DISTINCT CAST(v AS VARCHAR) AS x FROM unnest(org_unit_ids) AS t(v) WHERE v IS NOT NULL)), '') AS org_units, max(ended) AS last_run
FROM extract_run WHERE error IS NULL AND ended IS NOT NULL AND dry_run = false GROUP BY ALL
