"""Structured Streaming operators that incrementally update the batch jobs' tables."""
