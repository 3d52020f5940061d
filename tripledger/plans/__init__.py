"""Batch jobs. Each takes its inputs, outputs and clock as arguments and returns a report."""
