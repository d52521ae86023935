"""Readers and writers for edge lists, experiment logs and stored tables."""
