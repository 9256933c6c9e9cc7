"""Batch jobs that compose operators to read and write the lake's tables. Every job is safe to rerun."""
