"""Column -> Column helpers used inside the jobs."""
