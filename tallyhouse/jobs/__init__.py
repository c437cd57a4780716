"""Batch jobs that change stored tables: loads, refreshes and maintenance."""
