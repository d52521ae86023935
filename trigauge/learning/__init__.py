"""Models that predict sampling performance from graph properties."""
