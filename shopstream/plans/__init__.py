"""Queries and jobs composed from the operators, each over a data folder or explicit paths."""
