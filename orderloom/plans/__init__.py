"""Batch jobs that read inputs, apply operators and write tables and files. All jobs are safe to rerun."""
