"""Column functions: cleaning of raw event text and parsing of stored lines."""
