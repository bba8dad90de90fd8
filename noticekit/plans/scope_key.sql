-- Canonical scope key of each run: distinct ids as text, sorted as strings.
SELECT id,
       coalesce((SELECT string_agg(x, ',' ORDER BY x COLLATE "C")
                 FROM (SELECT DISTINCT CAST(v AS VARCHAR) AS x FROM unnest(org_unit_ids) AS t(v) WHERE v IS NOT NULL)), '')
         AS scope_key
FROM extract_run
