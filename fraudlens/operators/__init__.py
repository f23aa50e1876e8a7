"""Reusable Spark operators the jobs are composed from."""
