"""Jobs that train models on event data and evaluate them on held-out data."""
