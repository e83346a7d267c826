"""Schema definitions, table readers and table writers."""
