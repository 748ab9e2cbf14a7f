-- Uses: current_requests
SELECT * FROM current_requests
