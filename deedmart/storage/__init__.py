"""Storage for job output: data lake zones and databases, committed tables, and scratch space."""
