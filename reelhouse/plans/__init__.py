"""The reports and jobs: each takes the store tables and returns a DataFrame."""
