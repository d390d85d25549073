"""The jobs: each takes DataFrames (and rules) and returns a DataFrame."""
