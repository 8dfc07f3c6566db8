"""Table schemas, typed reads and snapshot writes."""
