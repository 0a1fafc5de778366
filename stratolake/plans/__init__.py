"""Jobs: each reads tables (or a lake), runs operators and returns a DataFrame."""
