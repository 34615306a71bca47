"""Batch jobs that write to a price store. All are safe to rerun after a failure."""
