"""Reading, loading, storing and exporting tables."""
