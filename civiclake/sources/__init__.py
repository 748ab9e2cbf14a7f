"""Storage readers and writers for the input tables, the JSON archive and the warehouse."""
