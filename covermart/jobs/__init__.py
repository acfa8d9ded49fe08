"""Idempotent, restartable batch jobs that persist their results."""
