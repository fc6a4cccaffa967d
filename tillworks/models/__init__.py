"""Models trained on the shop's data, each evaluated on held-out data."""
