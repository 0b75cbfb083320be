"""Batch jobs that write and maintain stored tables. All are safe to rerun after an interruption."""
