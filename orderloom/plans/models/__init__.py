"""Jobs that train models on historical orders and report evaluation metrics on held-out data."""
