"""Jobs and reports for the live and history promotion tables."""
