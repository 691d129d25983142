"""Column expressions shared across jobs. All use only built-in Spark functions."""
