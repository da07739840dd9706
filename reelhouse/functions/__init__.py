"""Column expressions shared by the reports, all built from Spark's own functions."""
