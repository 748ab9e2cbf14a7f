-- Each distinct attribute text that reads as a number or as a time.
-- Uses: features
WITH texts AS (
    SELECT DISTINCT unnest(json_extract_string(attributes, '$.*')) AS text FROM features
), numbers AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(text AS DOUBLE) END AS number,
           regexp_extract(
               text,
               '^ *(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?'
               || '(?:Z|[+-]\d\d(?::?\d\d)?)?)? *$',
               ['day', 'minute', 'second']
           ) AS iso
    FROM texts
)
SELECT text, number,
       CASE WHEN number BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(number::BIGINT)
            WHEN iso.day >= '0001' AND iso.minute < '24' THEN TRY_CAST(
                iso.day || ' ' || coalesce(nullif(iso.minute, ''), '00:00')
                || coalesce(nullif(iso.second, ''), ':00') AS TIMESTAMP)
       END AS time
FROM numbers
WHERE number IS NOT NULL OR iso.day <> ''
