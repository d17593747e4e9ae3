"""Input schemas, table readers, the bulk-file line parser and versioned table storage."""
