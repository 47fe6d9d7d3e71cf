"""Batch jobs that read input from storage and publish their output to it."""
