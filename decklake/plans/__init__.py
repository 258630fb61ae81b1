"""Jobs: each reads the tables in a folder and returns one result DataFrame."""
