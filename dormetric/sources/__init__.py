"""Table schemas, raw-table readers and the versioned table store."""
