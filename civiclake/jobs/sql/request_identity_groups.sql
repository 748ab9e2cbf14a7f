-- Uses: features
WITH RECURSIVE carried AS (
    SELECT source_file_name, feature_index, id_kind, attributes ->> id_kind AS id_value
    FROM (SELECT *, unnest(['GlobalID', 'OBJECTID']) AS id_kind FROM features)
    WHERE feed = 'requests' AND trim(id_value, ' ') <> ''
), links AS (
    SELECT DISTINCT one.id_kind, one.id_value, other.id_kind AS to_kind, other.id_value AS to_value
    FROM carried one JOIN carried other USING (source_file_name, feature_index)
), reachable AS (
    FROM links
    UNION
    SELECT reachable.id_kind, reachable.id_value, links.to_kind, links.to_value
    FROM reachable
    JOIN links ON links.id_kind = reachable.to_kind AND links.id_value = reachable.to_value
)
SELECT id_kind, id_value,
       coalesce(min(to_value) FILTER (to_kind = 'GlobalID'), id_value) AS canonical_id,
       count(*) AS group_size
FROM reachable
GROUP BY id_kind, id_value
