"""Job orchestration and table monitoring."""
