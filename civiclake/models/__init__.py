"""Models trained on requests and parcels. Each is evaluated on held-out data."""
