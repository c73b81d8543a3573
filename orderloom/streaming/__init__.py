"""Structured Streaming jobs. None uses a watermark, because late records must never be dropped.

Each job incrementally maintains a plain Parquet table. Results are independent of arrival order, micro-batch
boundaries, redeliveries and restarts.
"""
