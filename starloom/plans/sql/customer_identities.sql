WITH RECURSIVE shared AS (
    SELECT DISTINCT user_uuid, 'card ' || card_number AS value FROM load_orders WHERE card_number <> '' AND user_uuid IS NOT NULL
    UNION SELECT user_uuid, CAST(date_of_birth AS VARCHAR) || ' ' || lower(trim(email_address)) FROM load_users
    WHERE user_uuid IS NOT NULL AND date_of_birth IS NOT NULL AND trim(email_address) <> ''
), links AS (
    SELECT DISTINCT a.user_uuid AS a, b.user_uuid AS b FROM shared a JOIN shared b USING (value)
), reached AS (
    SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), ids AS (
    SELECT user_uuid FROM load_users WHERE user_uuid IS NOT NULL UNION SELECT user_uuid FROM load_orders WHERE user_uuid IS NOT NULL
), persons AS (
    SELECT user_uuid, coalesce(min(b), user_uuid) AS person_id FROM ids LEFT JOIN reached ON a = user_uuid GROUP BY user_uuid
)
SELECT user_uuid, person_id, count(*) OVER (PARTITION BY person_id) AS id_count FROM persons
