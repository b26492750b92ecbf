"""Jobs: each takes a session and the folder holding the tables, reads what
it needs with declared schemas, and returns the result DataFrame."""
