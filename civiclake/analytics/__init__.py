"""Reports on requests, parcels and places, and the queries behind the dashboard."""
