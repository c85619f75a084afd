"""The analyses, each a function from tables to a DataFrame."""
