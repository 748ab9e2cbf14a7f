-- Uses: screened_responses
WITH listed AS (
    SELECT dataset, file_name, generate_subscripts(elements, 1) AS position,
           unnest(elements) -> '$.attributes' AS a
    FROM (SELECT *, json_extract(document, '$.features[*]') AS elements FROM screened_responses)
    WHERE file_name IS NOT NULL
), written AS (
    SELECT *,
           nullif(upper(trim(regexp_replace(a ->> 'City', ' +', ' ', 'g'), ' ')), '') AS city,
           nullif(upper(trim(regexp_replace(a ->> 'Address', ' +', ' ', 'g'), ' ')), '') AS address,
           trim(a ->> if(dataset = 'standards', 'Date_Received', 'Date_Time_Opened'), ' ') AS text,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM listed
), records AS (
    SELECT *,
           CASE WHEN number BETWEEN -62135596800000 AND 253402300799999
                THEN epoch_ms(number::BIGINT)
                ELSE TRY_CAST(regexp_extract(text,
                    '^(\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?)(Z|[+-]\d\d(:?\d\d)?)?$', 1
                ) AS TIMESTAMP) END AS time
    FROM written
), cases AS (
    SELECT a ->> 'Case_Number' AS case_number, a ->> 'Problem' AS problem, city, address,
           time AS received_at
    FROM records
    WHERE dataset = 'standards' AND trim(case_number, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY file_name DESC, position DESC) = 1
), complaints AS (
    SELECT coalesce(a ->> 'GlobalID', a ->> 'OBJECTID') AS request_id, city, address, time
    FROM records
    WHERE dataset = 'requests' AND trim(request_id, ' ') <> '' AND contains(upper(coalesce(
        a ->> 'Request_Type', a ->> 'Additional_Subrequest_Type', a ->> 'Subrequest_Type'
    )), 'PROPERTY VIOLATION')
)
SELECT cases.*, count(DISTINCT request_id) AS prior_complaints, max(time) AS last_complaint_at
FROM cases LEFT JOIN complaints c
    ON c.city = cases.city AND c.address = cases.address AND time <= received_at
GROUP BY ALL
