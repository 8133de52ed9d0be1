"""Jobs that process the daily order-level exports: current orders, daily summaries and trends."""
