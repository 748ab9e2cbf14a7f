-- DuckDB counts edits in bytes, so the wide characters of each upper-case pair are first
-- swapped for lower-case letters.
-- Uses: ranked_parcel_rows
WITH RECURSIVE named AS (
    SELECT *, upper(trim(owner_name, ' ')) AS spelling FROM ranked_parcel_rows WHERE spelling <> ''
), seen AS (
    SELECT DISTINCT parcel_id, spelling FROM named
), links AS (
    SELECT DISTINCT one, other
    FROM (
        SELECT a.spelling AS one, b.spelling AS other,
               array_to_string(list_distinct(regexp_extract_all(one || other, '[^\x00-\x7f]')), '')
                   AS wide
        FROM seen a JOIN seen b USING (parcel_id)
    )
    WHERE levenshtein(translate(one, wide, 'abcdefghijklmnopqrstuvwxyz'),
                      translate(other, wide, 'abcdefghijklmnopqrstuvwxyz')) <= 2
), reachable AS (
    FROM links
    UNION SELECT reachable.one, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT owner, count(DISTINCT spelling) AS spellings, count(*) FILTER (recency = 1) AS parcels,
       coalesce(sum(total_appraised_value) FILTER (recency = 1), 0) AS appraised_value
FROM named JOIN (SELECT one AS spelling, min(other) AS owner FROM reachable GROUP BY 1)
    USING (spelling)
GROUP BY owner
