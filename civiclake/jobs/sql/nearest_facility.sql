-- Uses: features
WITH located AS (
    SELECT feed, source_file_name, feature_index, attributes ->> 'GLOBALID' AS id,
           (feature ->> '$.geometry.x')::DOUBLE AS x, (feature ->> '$.geometry.y')::DOUBLE AS y
    FROM features
    WHERE json_type(feature, '$.geometry.x') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(feature, '$.geometry.y') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), sites AS (
    SELECT list({'id': id, 'x': x, 'y': y})
    FROM located
    WHERE feed = 'facilities' AND trim(id, ' ') <> ''
      AND source_file_name = (SELECT max(source_file_name) FROM raw_facilities)
)
SELECT source_file_name, feature_index, nearest.id AS facility_id, nearest.feet AS distance_feet
FROM (
    SELECT *, list_min([{'feet': sqrt((site.x - x) ^ 2 + (site.y - y) ^ 2), 'id': site.id}
                        FOR site IN listed]) AS nearest
    FROM (SELECT *, (FROM sites) AS listed FROM located WHERE feed = 'requests')
)
