"""Audit and analytics reports on the data stores. Each takes DataFrames and returns a DataFrame."""
