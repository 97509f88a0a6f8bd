"""Jobs: each reads raw tables from a source folder, builds and stores its
tables, and returns the rows a user asked for as a DataFrame."""
