-- Live patrons with an SMS number row and an SMS hold channel.
SELECT u.id AS usr, u.home_ou
FROM usr u
WHERE u.deleted = false
  AND EXISTS (SELECT 1 FROM usr_setting s WHERE s.usr = u.id AND s.name = 'opac.default_sms_notify')
  AND EXISTS (SELECT 1 FROM usr_setting s WHERE s.usr = u.id AND s.name = 'opac.hold_notify' AND s.value ILIKE '%sms%')
