"""Jobs over the input tables: each takes a session and the folder holding the tables."""
