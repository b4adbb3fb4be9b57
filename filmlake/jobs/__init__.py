"""Batch jobs that write tables. Each can be rerun after an interruption without duplicating rows."""
