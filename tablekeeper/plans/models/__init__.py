"""Models trained on the shop's tables. Scores are deterministic for a given input."""
