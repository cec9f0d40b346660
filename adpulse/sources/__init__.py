"""Table schemas, readers and the warehouse the jobs write to."""
