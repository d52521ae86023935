"""Graph operators. Each operator processes all graphs in a corpus at once."""
