-- Uses: screened_responses
WITH records AS (
    SELECT dataset, unnest(json_extract(document, '$.features[*].attributes')) AS a
    FROM screened_responses
    WHERE file_name IS NOT NULL
), facts AS (
    SELECT dataset, a ->> 'City' AS written_city,
           coalesce(a ->> 'Request_Type', a ->> 'Additional_Subrequest_Type',
                    a ->> 'Subrequest_Type') AS category
    FROM records WHERE dataset = 'requests'
    UNION ALL BY NAME
    SELECT dataset,
           coalesce(a ->> 'PropCity', a ->> 'PropertyCity', a ->> 'SitusCity', a ->> 'City')
               AS written_city,
           coalesce(a ->> 'TotlAppr', a ->> 'TotalAppr', a ->> 'TotalAppraisal',
                    a ->> 'TotalAppraisedValue') AS amount
    FROM records WHERE dataset = 'parcels'
)
SELECT upper(trim(written_city, ' ')) AS city,
       count(*) FILTER (dataset = 'requests') AS total_311_requests,
       count(*) FILTER (contains(upper(category), 'PROPERTY VIOLATION'))
           AS total_property_violations,
       count(*) FILTER (dataset = 'parcels') AS total_properties,
       coalesce(avg(TRY_CAST(amount AS DOUBLE)) FILTER (
           regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
       ), 0) AS average_appraised_value
FROM facts
WHERE city <> ''
GROUP BY ALL
