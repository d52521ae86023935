"""Skew handling and fault tolerance: checkpointing, salted joins and range-partitioned windows."""
