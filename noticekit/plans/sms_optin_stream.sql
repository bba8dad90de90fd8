-- Per-patron SMS opt-in state after every setting row.
SELECT usr, bool_or(name = 'opac.default_sms_notify') AS has_sms_number,
       coalesce(bool_or(name = 'opac.hold_notify' AND value ILIKE '%sms%'), false) AS sms_channel,
       bool_or(name = 'opac.default_sms_notify')
         AND coalesce(bool_or(name = 'opac.hold_notify' AND value ILIKE '%sms%'), false) AS opted
FROM usr_setting GROUP BY usr
