"""Idempotent batch jobs that chain operators and persist the results."""
