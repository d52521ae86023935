"""Batch jobs that read input paths and write results. All can be restarted after a failure."""
