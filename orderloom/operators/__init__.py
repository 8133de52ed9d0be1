"""General-purpose DataFrame operators, all robust to key skew."""
