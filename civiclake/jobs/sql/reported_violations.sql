-- Each distinct violation request and place.
-- Uses: placed_request_rows
SELECT DISTINCT request_id, place_city, place_address
FROM placed_request_rows
WHERE trim(request_id, ' ') <> '' AND contains(upper(request_type), 'PROPERTY VIOLATION')
