"""Batch jobs that read input directories, write output directories and return the written data."""
