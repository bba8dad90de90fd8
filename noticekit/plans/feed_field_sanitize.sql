-- Catalogue titles cleaned like feed fields.
SELECT id,
       replace(regexp_replace(regexp_replace(coalesce(title, ''), '[\r\n]+', ' ', 'g'),
                              '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T\t\n\x0B\f\r ].*$', '\1', 's'), '|', '\|') AS clean_title
FROM bib_record
