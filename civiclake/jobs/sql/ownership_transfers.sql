-- DuckDB counts edits in bytes, so the wide characters of each upper-case pair are first
-- swapped for lower-case letters.
-- Uses: ranked_parcel_rows, owner_keys
WITH owned AS (
    SELECT *, upper(trim(owner_name, ' ')) AS buyer
    FROM ranked_parcel_rows
    WHERE buyer <> ''
    QUALIFY recency = min(recency) OVER (PARTITION BY parcel_id, source_file_name)
), steps AS (
    SELECT *, lag({'name': name, 'key': key, 'spelling': spelling, 'price': sale_price})
               OVER (PARTITION BY parcel_id ORDER BY source_file_name) AS earlier
    FROM owned JOIN owner_keys ON name = buyer
), pairs AS (
    SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS narrow, array_to_string(
               list_distinct(regexp_extract_all(key || earlier.key, '[^\x00-\x7f]')), '') AS wide
    FROM steps
)
SELECT parcel_id, source_file_name, snapshot_at AS first_seen_at, city_key AS property_city,
       earlier.name AS seller, buyer, sale_price,
       coalesce(isfinite(sale_price) AND sale_price >= 1000, false) AS is_market_sale
FROM pairs
WHERE key <> earlier.key AND (sale_price <> earlier.price OR least(
    levenshtein(translate(key, wide, narrow), translate(earlier.key, wide, narrow)),
    levenshtein(translate(spelling, wide, narrow), translate(earlier.spelling, wide, narrow))) > 3)
