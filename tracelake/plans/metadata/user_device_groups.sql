WITH RECURSIVE sightings AS (
    SELECT record_id,
        unnest(['user:' || said['user.id'], 'email:' || lower(said['user.email']),
            'device:' || said['device.id']]) AS id
    FROM described
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM sightings a JOIN sightings b USING (record_id)
    WHERE a.id IS NOT NULL AND b.id IS NOT NULL
), reached AS (
    SELECT id, other FROM links UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT id AS identifier, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
