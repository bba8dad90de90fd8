-- SMS numbers cleaned for an email-to-SMS gateway.
SELECT id AS setting_id, usr, regexp_replace(CASE WHEN ltrim(value) LIKE '"%' AND json_valid(value) AND json_type(value) = 'VARCHAR'
            THEN json_extract_string(value, '$') ELSE value END, '[\-()\s\p{Zs}]', '', 'g') AS number
FROM (SELECT DISTINCT id, usr, value FROM usr_setting WHERE name = 'opac.default_sms_notify' AND value IS NOT NULL)
