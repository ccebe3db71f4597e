"""Batch jobs and reports, with one module per data lake layer or audience."""
