-- Last committed run per feed and scope key seen in the run log.
WITH keyed AS (SELECT *, coalesce((SELECT string_agg(x, ',' ORDER BY x COLLATE "C")
                 FROM (SELECT DISTINCT CAST(v AS VARCHAR) AS x FROM unnest(org_unit_ids) AS t(v) WHERE v IS NOT NULL)), '') AS org_units FROM extract_run)
SELECT feed AS extract_type, org_units,
       coalesce(max(ended) FILTER (WHERE error IS NULL AND ended IS NOT NULL AND dry_run = false),
                TIMESTAMPTZ '1900-01-01 00:00:00+00') AS last_run
FROM keyed GROUP BY ALL
