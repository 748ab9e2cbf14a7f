-- Uses: features, readable_values
SELECT coalesce(a ->> 'GlobalID', a ->> 'OBJECTID') AS request_id,
       coalesce(a ->> 'Request_Type', a ->> 'Additional_Subrequest_Type', a ->> 'Subrequest_Type')
           AS request_type,
       coalesce(a ->> 'Subrequest_Type', a ->> 'Additional_Subrequest_Type') AS subrequest_type,
       coalesce(a ->> 'Status', 'Closed') AS status,
       upper(trim(a ->> 'City', ' ')) AS city,
       a ->> 'Address' AS address,
       a ->> 'Council_District' AS council_district,
       north.number AS latitude, east.number AS longitude,
       opened.time AS date_time_opened, closed.time AS date_time_closed,
       source_file_name, loaded_at
FROM (SELECT *, attributes AS a FROM features WHERE feed = 'requests' AND has_attributes)
LEFT JOIN readable_values north ON north.text = (a ->> 'Latitude')
LEFT JOIN readable_values east ON east.text = (a ->> 'Longitude')
LEFT JOIN readable_values opened ON opened.text = (a ->> 'Date_Time_Opened')
LEFT JOIN readable_values closed ON closed.text = (a ->> 'Date_Time_Closed')
