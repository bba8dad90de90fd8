-- Each patron's current card and whether the card belongs to the patron.
SELECT u.id AS usr, u.card AS card_id, c.barcode, c.usr = u.id AS owner_matches
FROM usr u LEFT JOIN card c ON c.id = u.card
