"""Batch jobs that read input, write to caller-specified directories and are safe to rerun."""
