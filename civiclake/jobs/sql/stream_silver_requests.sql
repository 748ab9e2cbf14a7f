-- Uses: features
SELECT source_file_name, feature_index,
       coalesce(a ->> 'GlobalID', a ->> 'OBJECTID') AS request_id,
       coalesce(a ->> 'Request_Type', a ->> 'Additional_Subrequest_Type', a ->> 'Subrequest_Type')
           AS request_type,
       coalesce(a ->> 'Status', 'Closed') AS status,
       upper(trim(a ->> 'City', ' ')) AS city
FROM (SELECT *, attributes AS a FROM features WHERE feed = 'requests' AND has_attributes)
