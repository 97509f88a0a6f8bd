"""Raw table schemas, readers and stored-table writers."""
