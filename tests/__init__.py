"""Tests for the trigauge library."""
