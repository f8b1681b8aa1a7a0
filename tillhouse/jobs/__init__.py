"""Idempotent batch jobs that read and write warehouse tables."""
