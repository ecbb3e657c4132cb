"""Domain-independent DataFrame operators. None requires all rows for a key to fit in a single task."""
