"""Column expressions: each takes columns and gives a column, and none starts a job."""
